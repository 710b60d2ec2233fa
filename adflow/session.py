"""Session helpers: where jobs write their tables, and size-checked broadcasts."""

from __future__ import annotations

import importlib
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh folder of its own; a cluster without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adflow-"))
    return sc.getCheckpointDir().rstrip("/")


def ship_with_tasks(*modules: str) -> None:
    """Serialise these modules by value with the tasks that use them, so that Python workers need no
    installed copy of the package."""
    for name in modules:
        cloudpickle.register_pickle_by_value(importlib.import_module(name))


def new_path(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).options(**(options or {})).load(path)


def checked_broadcast(df: DataFrame, max_rows: int, count_df: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    ``count_df`` is counted instead of ``df`` when the bound is on another shape of the same
    data (for instance the flat offers behind a table packed by size). Beyond the bound the
    join is left to the planner, which shuffles both sides and lets adaptive execution split
    skewed partitions.
    """
    n = (count_df if count_df is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df
