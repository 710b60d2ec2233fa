"""Auctions over a bid-request stream against a fixed inventory and state snapshot.

Spark's state store remembers which lines were decided, so a line that is delivered again never reaches
the auction, and no micro-batch reads what earlier ones wrote. Each batch parses and validates its new
lines, quarantines the invalid ones, decides the rest and writes decisions, result events and impression
events under its batch id; a replayed batch overwrites its own output. The packed offers and the users'
state are stored once, when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY
from adflow.operators import auction as A
from adflow.operators import state as S
from adflow.operators.offer_bits import pack_offers
from adflow.schemas import DECISION_COLUMNS
from adflow.session import new_path, write_table
from adflow.sources import bid_requests as BR


class AuctionSink:
    """foreachBatch sink that keeps ``quarantine``, ``decisions``, ``results`` and ``impressions`` under
    ``root``, one folder for each batch."""

    def __init__(self, root: str, packed: DataFrame, user_state: DataFrame | None, seed: int = DEFAULT_POLICY.seed):
        self.root = root.rstrip("/")
        self.packed = packed
        self.user_state = user_state
        self.seed = seed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def put(kind: str, rows: DataFrame) -> DataFrame:
            return write_table(rows, f"{self.root}/{kind}/batch_id={batch_id}")

        put("quarantine", BR.rejected_lines(BR.parse_bid_log(batch)))
        requests = BR.flat_requests(batch).filter(F.col("valid"))
        contexts = S.attach_user_state(requests, self.user_state)
        decided = A.run_packed_auction(contexts, self.packed, with_state=True, seed=self.seed)
        decided = put("decisions", decided.select(*DECISION_COLUMNS, "imp_id", "winner_category"))
        put("results", A.auction_result_events(decided))
        put("impressions", A.impression_events(decided))

    def decisions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/decisions").select(*DECISION_COLUMNS)


def run_auction_stream(
    stream: DataFrame, root: str, checkpoint: str, offers: DataFrame, user_state: DataFrame | None
) -> AuctionSink:
    """Decide every available request line (restartable from ``checkpoint``), then stop.

    The ids of all lines stay in the state store, a few bytes each, so a repeated line is known however
    late it comes.
    """
    if user_state is not None:
        user_state = write_table(user_state, new_path(stream.sparkSession, "user_state"))
    sink = AuctionSink(root, pack_offers(offers), user_state)
    new_lines = stream.dropDuplicates(["log_id"])
    query = new_lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return sink
