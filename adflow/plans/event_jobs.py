"""Event jobs: Avro storage of result events, keyed publication, and the live outcome stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.operators import state as S
from adflow.schemas import AUCTION_EVENT_COLUMNS
from adflow.session import new_path
from adflow.sources import avro_events as AV
from adflow.sources import event_sink as SINK
from adflow.sources.tables import read_table
from adflow.streaming.outcomes import run_outcome_stream
from adflow.streaming.sources import table_glob, topic_stream


def event_avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result events as Avro in a fresh folder and read them back with the schema."""
    events = read_table(spark, data_dir, "auction_events").select(*AUCTION_EVENT_COLUMNS)
    path = new_path(spark, "auction_results_avro")
    AV.write_events(events, path, "auction_results")
    return AV.read_events(spark, path, "auction_results").select(*AUCTION_EVENT_COLUMNS)


def event_sink_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish impressions and result events keyed by user id, read them back and count
    records per (topic, key)."""
    imps = S.impression_records(read_table(spark, data_dir, "impression_log")).select(
        "user_id", "campaign_id", "creative_id", "category", "price", "ts_millis"
    )
    results = read_table(spark, data_dir, "auction_events").select(*AUCTION_EVENT_COLUMNS)
    records = SINK.keyed_records(imps, "impression-events").unionByName(SINK.keyed_records(results, "auction-results"))
    path = new_path(spark, "topics")
    SINK.publish(records, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    back = SINK.read_published(spark, path)
    return back.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("events"))


def auction_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result topic into per-minute outcome counts, once per request id."""
    events = read_table(spark, data_dir, "auction_events")
    stream = topic_stream(spark, events.schema, table_glob(data_dir, "auction_events"))
    root = new_path(spark, "outcome_stream")
    return run_outcome_stream(stream, root, f"{root}/_checkpoint")
