"""Stream sources over landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_glob(data_dir: str, name: str) -> str:
    """Pattern naming the landed table ``{name}.parquet`` for a file stream source, which
    watches a folder pattern rather than a single file."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def topic_stream(
    spark: SparkSession,
    schema: T.StructType,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed topic from its earliest record with a declared schema.

    File formats read ``path`` (a folder or pattern) with ``schema``; ``fmt='kafka'`` reads the
    broker named in ``options`` from the earliest offset and decodes each value as JSON of
    ``schema`` (the Kafka connector is not bundled with every Spark build).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        from pyspark.sql import functions as F

        raw = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**opts).load()
        return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("v")).select("v.*")
    reader = spark.readStream.schema(schema).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
