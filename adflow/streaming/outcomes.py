"""Live outcome counts from the auction-result topic.

Each micro-batch keeps one row per request id and writes (request_id, minute, outcome) under
its batch id; the panel counts distinct request ids per event-time minute and outcome, so
redeliveries, late events and replayed batches are all counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.functions.columns import floor_to


class OutcomeSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["request_id"]).select(
            "request_id", floor_to("ts_millis", 60_000).alias("minute_start_ms"), "outcome"
        )
        rows.write.mode("overwrite").parquet(f"{self.root}/events/batch_id={batch_id}")

    def counts(self, spark: SparkSession) -> DataFrame:
        ev = spark.read.parquet(f"{self.root}/events")
        return ev.groupBy("minute_start_ms", "outcome").agg(F.countDistinct("request_id").alias("events"))


def run_outcome_stream(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Process every available event (restartable from ``checkpoint``), then return the counts."""
    sink = OutcomeSink(root)
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return sink.counts(stream.sparkSession)
