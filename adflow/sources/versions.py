"""Results that later jobs find by name, and related tables that are replaced together."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adflow.session import work_root, write_table

_LIST = "published_ns long, folder string"


def _home(spark: SparkSession, name: str) -> str:
    """The folder of all versions of ``name``: the same for every session with one work folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{root.rstrip('/')}/published/{name}"


def publish(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as a new version of ``name`` and return what was written.

    The version is listed, by one small file, after all its tables are complete. So readers see all
    of them or none, and a failed run changes nothing. Older versions stay for those who read them.
    """
    home = _home(spark, name)
    folder = f"{home}/{uuid.uuid4().hex}"
    written = {table: write_table(df, f"{folder}/{table}") for table, df in tables.items()}
    listed = spark.createDataFrame([(time.time_ns(), folder)], _LIST).coalesce(1)
    listed.write.mode("append").parquet(f"{home}/versions")
    return written


def published(spark: SparkSession, name: str, tables: list[str]) -> list[DataFrame] | None:
    """The given tables of the latest version of ``name``; None if nothing was published yet."""
    try:
        versions = spark.read.schema(_LIST).parquet(f"{_home(spark, name)}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    folder = versions.orderBy("published_ns", ascending=False).first().folder
    return [spark.read.parquet(f"{folder}/{table}") for table in tables]
