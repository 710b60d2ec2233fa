"""Results do not depend on whether small inputs are broadcast or shuffled."""

from adflow.operators import auction as A
from adflow.plans import auctions, state_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_shuffled_joins_give_the_same_decisions(spark, sf001, monkeypatch):
    broadcast = _rows(state_jobs.auction_decisions_with_state(spark, sf001))
    monkeypatch.setattr(A, "MAX_BROADCAST_OFFERS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _rows(state_jobs.auction_decisions_with_state(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert broadcast == shuffled


def test_decisions_do_not_depend_on_partitioning(spark, sf001):
    a = _rows(auctions.decisions(spark, sf001).select("log_id", "outcome", "winner_creative_id", "survivors"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = _rows(auctions.decisions(spark, sf001).select("log_id", "outcome", "winner_creative_id", "survivors"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
