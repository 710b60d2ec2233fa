"""Event tables stored as Avro files in the declared event schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adflow.schemas import AUCTION_RESULT_AVRO_SCHEMA, IMPRESSION_AVRO_SCHEMA

# Spark's built-in Avro file source, addressed by class name so that no short-name
# registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

SCHEMAS = {"auction_results": AUCTION_RESULT_AVRO_SCHEMA, "impressions": IMPRESSION_AVRO_SCHEMA}


def write_events(df: DataFrame, path: str, kind: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Avro records of the ``kind`` event schema ('auction_results' or
    'impressions'); the outcome is stored as the schema's enum."""
    writer = df.write.mode("errorifexists").format(AVRO_FORMAT).option("avroSchema", SCHEMAS[kind])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_events(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read Avro event files back with the declared schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", SCHEMAS[kind]).load(path)
