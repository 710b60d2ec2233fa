"""Publishing events to keyed destinations (topics) and reading them back.

Each record is (topic, key, value) with the event serialised as JSON of its schema as the
value. Records are hash-partitioned by key, so every record of one key lands in one partition
in publish order, as a keyed topic guarantees. File destinations write one folder per topic;
``fmt='kafka'`` hands the same (key, value) projection to the Kafka sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keyed_records(events: DataFrame, topic: str, key_col: str = "user_id") -> DataFrame:
    """Project events to (topic, key, value)."""
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]))
    return events.select(F.lit(topic).alias("topic"), F.col(key_col).alias("key"), value.alias("value"))


def publish(records: DataFrame, path: str | None, partitions: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write keyed records, co-locating each key in one of ``partitions`` partitions."""
    out = records.repartition(partitions, "key")
    if fmt == "kafka":
        out.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("errorifexists").format(fmt).partitionBy("topic").save(path)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
