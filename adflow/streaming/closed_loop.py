"""Auctions over a request stream in which every win limits its user's later requests.

A line can arrive after later requests of its user were decided. So each micro-batch decides all
requests of the users it touches again, in the order of their receive times, and writes the outcome
under its batch id. A request's decision is the one of the last batch that has it. A replayed batch
overwrites its own output, and users without new requests cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY, Policy
from adflow.operators import auction as A
from adflow.operators import requests as R
from adflow.operators import state as S
from adflow.operators.allocation import packed_allocation
from adflow.operators.offer_bits import pack_offers
from adflow.session import write_table
from adflow.sources import bid_requests as BR
from adflow.streaming.impressions import read_batches


class ClosedLoopSink:
    """foreachBatch sink that keeps these tables under ``root``, one folder for each batch:
    ``quarantine``, ``requests``, ``decisions``, ``results`` and ``impressions`` (events), and the
    state of the batch's users, ``counters`` and ``history``. User '' has no state."""

    def __init__(self, root: str, offers: DataFrame, policy: Policy = DEFAULT_POLICY):
        self.root = root.rstrip("/")
        self.packed = pack_offers(offers)
        self.policy = policy

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def put(kind: str, rows: DataFrame) -> DataFrame:
            return write_table(rows, f"{self.root}/{kind}/batch_id={batch_id}")

        put("quarantine", BR.rejected_lines(BR.parse_bid_log(batch)))
        requests = put("requests", R.auction_requests(BR.flat_requests(batch)))
        earlier = read_batches(batch.sparkSession, f"{self.root}/requests", below=batch_id)
        if earlier is not None:
            users = requests.where("user_id <> ''").select("user_id").distinct()
            again = earlier.drop("batch_id").join(users, "user_id", "left_semi")
            requests = requests.unionByName(again).dropDuplicates(["log_id"])

        decided = put("decisions", packed_allocation(requests, self.packed, self.policy, keep=["request_id", "imp_id"]))
        put("results", A.auction_result_events(decided))
        won = put("impressions", A.impression_events(decided))
        windows = S.window_counts(won.where("user_id <> ''"), self.policy)
        put("counters", S.frequency_counters(windows, self.policy))
        put("history", S.win_history(windows, self.policy))

    def decisions(self, spark: SparkSession) -> DataFrame:
        """The decision of every valid request so far."""
        every = read_batches(spark, f"{self.root}/decisions")
        row = F.struct(*(c for c in every.columns if c != "batch_id"))
        return every.groupBy("log_id").agg(F.max_by(row, "batch_id").alias("last")).select("last.*")

    def state(self, spark: SparkSession, kind: str) -> DataFrame:
        """The current 'counters' or 'history' of every user."""
        last = read_batches(spark, f"{self.root}/decisions").groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
        return read_batches(spark, f"{self.root}/{kind}").join(last, ["user_id", "batch_id"]).drop("batch_id")


def run_closed_loop(
    stream: DataFrame, root: str, checkpoint: str, offers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> ClosedLoopSink:
    """Decide every available request line (restartable from ``checkpoint``), then stop."""
    sink = ClosedLoopSink(root, offers, policy)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return sink
