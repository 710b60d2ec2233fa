"""Jobs over the bid-request log: ingestion, candidates, decisions and their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY
from adflow.operators import auction as A
from adflow.operators import requests as R
from adflow.plans.common import inventory_tables, offers, requests
from adflow.schemas import DECISION_COLUMNS
from adflow.session import new_path, write_table
from adflow.sources import bid_requests as BR
from adflow.sources.avro_events import read_events, write_events
from adflow.sources.tables import read_table



def bid_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bid log once and write it partitioned by validity: ``valid=true`` holds the
    requests in the nested schema with defaults filled, ``valid=false`` the quarantined lines
    with their reason and raw body. Returns one validity row per log line."""
    path = new_path(spark, "bid_requests")
    BR.ingest_rows(read_table(spark, data_dir, "bid_log")).write.partitionBy("valid").parquet(path)
    return BR.summary_of_ingest_rows(spark.read.parquet(path))


def resolve_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_user(requests(spark, data_dir))


def auction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.auction_context(requests(spark, data_dir))


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_requests(requests(spark, data_dir))


def size_matched_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (valid request, active creative of the banner's size)."""
    return A.candidates(_contexts(spark, data_dir), offers(spark, data_dir)).select(
        "log_id", "creative_id", "campaign_id", "advertiser_domain", "category", "bid_price"
    )


def blocked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates the request's block lists remove, with the reason."""
    c = A.candidates(_contexts(spark, data_dir), offers(spark, data_dir), keep=["log_id", "bcat", "badv"])
    reason = A.block_reason(F.col("category"), F.col("advertiser_domain"))
    return c.select("log_id", "creative_id", "campaign_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def unblocked_candidates(contexts: DataFrame, offer_table: DataFrame, keep: list[str]) -> DataFrame:
    """Size-matched candidates that survive blocking."""
    keep = list(dict.fromkeys(keep + ["bcat", "badv"]))
    return A.candidates(contexts, offer_table, keep=keep).filter(A.blocking_rule(A.CANDIDATE))


def floor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblocked candidates marked by whether they clear the floor."""
    c = unblocked_candidates(_contexts(spark, data_dir), offers(spark, data_dir), ["log_id", "bidfloor"])
    floor = F.coalesce(F.col("bidfloor"), F.lit(0.0))
    return c.select(
        "log_id", "creative_id", "bid_price", floor.alias("bidfloor"), A.floor_rule(A.CANDIDATE).alias("kept")
    )


def decisions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_POLICY.seed) -> DataFrame:
    """Wide decision rows for every valid request, without frequency state."""
    return A.run_auction(R.auction_requests(requests(spark, data_dir)), offers(spark, data_dir), with_state=False, seed=seed)


def auction_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every valid logged request without state; writes the decisions table."""
    out = decisions(spark, data_dir).select(*DECISION_COLUMNS)
    return write_table(out, new_path(spark, "auction_decisions"))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def auction_result_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result events of every decision, written as Avro in the result schema and
    hash-partitioned by user id (each user's events in one file, as a keyed topic keeps them)."""
    events = A.auction_result_events(decisions(spark, data_dir))
    path = new_path(spark, "auction_results")
    keyed = events.repartition(_partitions(spark), "user_id").sortWithinPartitions("user_id", "ts_millis")
    write_events(keyed, path, "auction_results")
    return read_events(spark, path, "auction_results").select(*events.columns)


def impression_events_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression events of every fill, written as Avro in the impression schema and
    hash-partitioned by user id. Returns the events with the ``log_id`` of their request."""
    imps = write_table(A.impression_events(decisions(spark, data_dir)), new_path(spark, "filled_requests"))
    events = imps.drop("log_id").repartition(_partitions(spark), "user_id").sortWithinPartitions("user_id", "ts_millis")
    write_events(events, new_path(spark, "impression_events"), "impressions")
    return imps


def bid_response_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid responses as JSON lines text files, zipped since most of a line is markup that many repeat;
    returns the exported rows."""
    _, _, creatives = inventory_tables(spark, data_dir)
    resp = A.bid_responses(decisions(spark, data_dir), creatives)
    stored = write_table(resp, new_path(spark, "bid_response_index"))
    stored.select("json").write.text(new_path(spark, "bid_responses"), compression="gzip")
    return stored


def tied_top_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fill, the candidates tied at the winning bid."""
    return A.tied_top_bids(
        _contexts(spark, data_dir), offers(spark, data_dir), A.standard_rules(False), DEFAULT_POLICY.seed
    )


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard stages plus an extra caller rule (a ban on campaigns whose bid ends in .05),
    showing per-stage survivor counts and the NO_FILL_OTHER outcome of later stages."""
    rules = A.standard_rules(with_state=False) + [
        ("no_odd_nickel", lambda o: F.round(o["bid_price"] * 100) % 10 != 5),
    ]
    return A.apply_rules(_contexts(spark, data_dir), offers(spark, data_dir), rules)
