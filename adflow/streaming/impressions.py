"""Impression stream to windowed counts.

Each micro-batch applies the lateness rule exactly: an event is dropped if the highest event
time among everything that arrived before it (earlier batches, then earlier rows of its own
batch in arrival order) reaches its window end plus the watermark delay and allowed lateness.
The batch writes its partial window counts and the highest event time so far under its batch id, so a
replay overwrites rather than adds. Windowed counts are the sum of the partials; ``counters`` follows
them into frequency state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY, Policy
from adflow.functions.columns import window_end
from adflow.operators import state as S


def _batch_dirs(spark: SparkSession, root: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame | None:
    """What all batches, or those before ``below``, wrote to ``folder``; None if there are none."""
    paths = [f"{folder}/batch_id={i}" for i in _batch_dirs(spark, folder) if below is None or i < below]
    return spark.read.option("basePath", folder).parquet(*paths) if paths else None


PARTIALS = (
    "user_id string, campaign_id string, window_end_ms long, count long, "
    "first struct<ts_millis:long,category:string>, seen_ms long"
)


class WindowCountSink:
    """foreachBatch sink that keeps ``partials/batch_id=N`` (window counts of batch N alone) and
    ``marks/batch_id=N`` (the highest event time up to batch N) under ``root``."""

    def __init__(self, root: str, policy: Policy = DEFAULT_POLICY):
        self.root = root.rstrip("/")
        self.policy = policy

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [i for i in _batch_dirs(spark, f"{self.root}/marks") if i < batch_id]
        carry = spark.read.parquet(f"{self.root}/marks/batch_id={earlier[-1]}").first().max_ts if earlier else None
        recs = S.impression_records(batch)
        mark = recs.agg(F.greatest(F.max("ts_millis"), F.lit(carry).cast("long")).alias("max_ts"))
        mark.write.mode("overwrite").parquet(f"{self.root}/marks/batch_id={batch_id}")
        seen = spark.read.parquet(f"{self.root}/marks/batch_id={batch_id}").first().max_ts

        recs = S.prior_max(recs, "ts_millis", out="m").withColumn("m", F.greatest("m", F.lit(carry).cast("long")))
        end = window_end("ts_millis", self.policy.window_ms)
        kept = recs.filter(F.col("m").isNull() | (F.col("m") < end + F.lit(self.policy.drop_after_ms)))
        partial = kept.withColumn("window_end_ms", end).groupBy("user_id", "campaign_id", "window_end_ms").agg(
            F.count(F.lit(1)).alias("count"), F.min(F.struct("ts_millis", "category")).alias("first")
        )
        partial = partial.withColumn("seen_ms", F.lit(seen).cast("long"))
        partial.write.mode("overwrite").parquet(f"{self.root}/partials/batch_id={batch_id}")

    def windows(self, spark: SparkSession) -> DataFrame:
        """Windowed counts merged over every batch written so far."""
        parts = read_batches(spark, f"{self.root}/partials")
        if parts is None:
            parts = spark.createDataFrame([], PARTIALS)
        return parts.groupBy("user_id", "campaign_id", "window_end_ms").agg(
            F.min("first")["category"].alias("category"), F.sum("count").cast("bigint").alias("count")
        )


def run_impression_stream(stream: DataFrame, root: str, checkpoint: str, policy: Policy = DEFAULT_POLICY) -> WindowCountSink:
    """Run the impression stream until every available record is processed, then stop.

    Restarting with the same ``root`` and ``checkpoint`` resumes after the last committed batch.
    """
    sink = WindowCountSink(root, policy)
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    return sink
