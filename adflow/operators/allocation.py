"""Closed-loop allocation: every win caps and separates the same user's later requests.

A decision depends on the user's earlier decisions, so no window function expresses it; it is
parallel by user, though, since nothing is shared across users. Stateless work stays in Spark: the
size match, the block lists and the floor leave each request a set of offers (``offer_bits``), so
that it travels as a few words and not with its candidates. Requests are then hash-partitioned by
user and sorted by (user, time, log_id), and one pass of ``mapInArrow`` walks each partition in
order, keeping only the current user's state. Every partition begins with the offers. A win becomes
an impression in its 10 s window, visible to the user's requests from window end plus the visibility
lag; counters expire a TTL after their last visible write, and recent categories follow the policy's
history mode.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.config import DEFAULT_POLICY, Policy
from adflow.operators import offer_bits
from adflow.session import ship_with_tasks

#: What a decision adds to its request.
DECIDED = {
    "outcome": pa.string(), "nbr": pa.int32(), "winner_campaign_id": pa.string(), "winner_creative_id": pa.string(),
    "winner_category": pa.string(), "winner_price": pa.float64(), "candidates_initial": pa.int32(),
    "candidates_after_blocking": pa.int32(), "candidates_after_freq_compsep": pa.int32(), "candidates_after_floor": pa.int32(),
}
_TYPES = {pa.string(): T.StringType(), pa.int32(): T.IntegerType(), pa.float64(): T.DoubleType()}
#: Outcome and no-bid code by the first stage that left no offer.
_EMPTY = [("NO_FILL_BLOCKING", 200), ("NO_FILL_BLOCKING", 201), ("NO_FILL_FREQ_COMPSEP", 202), ("NO_FILL_FLOOR", 203)]


def allocation_inputs(contexts: DataFrame, packed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per request: how many offers match its size and pass its block lists, ``served`` (the set
    of those whose campaign has a cap above 0) and ``paying``, how many of the highest bids reach the
    floor (null: all)."""
    sets = offer_bits.stage_sets(contexts, packed, with_state=False)
    return sets.select(
        *dict.fromkeys(["log_id", "user_id", "ts_millis", *keep, *offer_bits.join_keys(packed)]),
        offer_bits.members(F.col("stage_0")).alias("matched"),
        offer_bits.members(F.col("stage_1")).alias("unblocked"),
        F.col("stage_2").alias("served"),
        F.when(F.col("bidfloor") > 0, offer_bits.reaching(F.col("bids"), F.col("bidfloor"))).alias("paying"),
    )


def _bit(place: int) -> int:
    """Where an offer's bit is when the words of a set are read as one number of 64 bits each."""
    return place // 63 * 64 + place % 63


class _Offers:
    """The offers of one banner size, by bit, and the sets of each campaign and category."""

    def __init__(self):
        self.offers: dict[int, dict] = {}
        self.sets: dict[tuple[str, str], int] = {}

    def add(self, offer: dict) -> None:
        bit = _bit(offer["place"])
        self.offers[bit] = offer
        for kind in ("campaign_id", "category"):
            name = (kind, offer[kind])
            self.sets[name] = self.sets.get(name, 0) | 1 << bit

    def winner(self, left: int, seed: int, log_id: int) -> dict:
        """The highest bid of ``left``; among several the one with the highest tie hash, as in
        ``offer_bits.winning_place``."""
        tied = []
        while left:
            low = left & -left
            offer = self.offers[low.bit_length() - 1]
            if tied and offer["bid_price"] != tied[0]["bid_price"]:
                break
            tied.append(offer)
            left ^= low
        if len(tied) == 1:
            return tied[0]
        text = f"{seed}|{log_id}|"
        return max(tied, key=lambda o: (hashlib.md5((text + o["creative_id"]).encode()).hexdigest()[:7], o["place"]))


class _UserState:
    """What a user's wins forbid. Requests come in time order."""

    def __init__(self, policy: Policy):
        self.policy = policy
        self.pending: dict[int, dict[str, list]] = {}  # by window end, earliest first
        self.counters: dict[str, list] = {}
        self.capped: dict[str, int] = {}  # campaigns at their cap, and the last time that holds for
        self.won: dict[str, int] = {}  # categories, and the end of the last window with a win
        self.latest = 0
        self.changes_ms = None  # when time alone changes what is forbidden
        self.forbidden: dict[tuple, int] = {}

    def win(self, offer: dict, ts: int) -> None:
        end = ts // self.policy.window_ms * self.policy.window_ms + self.policy.window_ms
        self.pending.setdefault(end, {}).setdefault(offer["campaign_id"], [0, offer])[0] += 1
        visible = next(iter(self.pending)) + self.policy.visibility_lag_ms
        self.changes_ms = visible if self.changes_ms is None else min(self.changes_ms, visible)

    def advance(self, t: int) -> None:
        """Make windows visible, and forget what has expired by ``t``."""
        lag, ttl, span = self.policy.visibility_lag_ms, self.policy.counter_ttl_ms, self.policy.history_ms
        while self.pending and (end := next(iter(self.pending))) + lag <= t:
            for campaign, (count, offer) in self.pending.pop(end).items():
                known = self.counters.get(campaign)
                total = count if known is None or end - known[1] > ttl else known[0] + count
                self.counters[campaign] = [total, end]
                if total >= offer["frequency_cap"]:
                    self.capped[campaign] = end + lag + ttl
                else:
                    self.capped.pop(campaign, None)
                if offer["category"] is not None:
                    self.won[offer["category"]] = end
            self.latest = end
        self.capped = {c: until for c, until in self.capped.items() if t <= until}
        sliding = self.policy.history_mode == "sliding"
        since = (t if sliding else self.latest) - span
        self.won = {c: end for c, end in self.won.items() if end > since}
        changes = [until + 1 for until in self.capped.values()]
        changes += [end + span for end in self.won.values()] if sliding else []
        changes += [next(iter(self.pending)) + lag] if self.pending else []
        self.changes_ms = min(changes, default=None)
        self.forbidden = {}

    def taken(self, size: tuple, offers: _Offers, t: int) -> int:
        """The offers of a size that the user may not get at ``t``."""
        if self.changes_ms is not None and t >= self.changes_ms:
            self.advance(t)
        found = self.forbidden.get(size)
        if found is None:
            found = 0
            for kind, names in (("campaign_id", self.capped), ("category", self.won)):
                for name in names:
                    found |= offers.sets.get((kind, name), 0)
            self.forbidden[size] = found
        return found


def _decide_partition(policy: Policy, size: list[str], same: list[str]):
    def run(batches):
        by_size: dict[tuple, _Offers] = {}
        user, state = None, None
        for batch in batches:
            first = len(batch) - batch["place"].null_count
            for offer in batch.slice(0, first).to_pylist():
                by_size.setdefault(tuple(offer[c] for c in size), _Offers()).add(offer)
            requests = batch.slice(first)
            if not len(requests):
                continue
            sets = requests["served"]
            words, at = sets.values.to_numpy(zero_copy_only=False), sets.offsets.to_pylist()
            columns = [requests[c].to_pylist() for c in ("log_id", "user_id", "ts_millis", "matched", "unblocked", "paying")]
            sizes = zip(*(requests[c].to_pylist() for c in size), strict=True)
            out = []
            for i, (key, log_id, name, t, matched, unblocked, paying) in enumerate(zip(sizes, *columns, strict=True)):
                if name != user or state is None:
                    user, state = name, _UserState(policy)
                left, offers = int.from_bytes(words[at[i]:at[i + 1]].tobytes(), "little"), by_size.get(key)
                if left and name != "":
                    left &= ~state.taken(key, offers, t)
                paid = left if paying is None else left & ((1 << _bit(paying)) - 1)
                counts = (matched, unblocked, left.bit_count(), paid.bit_count())
                if paid:
                    won = offers.winner(paid, policy.seed, log_id)
                    if name != "":
                        state.win(won, t)
                    out.append(("FILLED", None, won["campaign_id"], won["creative_id"], won["category"], won["bid_price"], *counts))
                else:
                    out.append((*_EMPTY[counts.index(0)], None, None, None, None, *counts))
            decided = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), DECIDED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(requests[c] for c in same), *decided], [*same, *DECIDED])

    return run


def closed_loop_allocation(
    contexts: DataFrame, offers: DataFrame, policy: Policy = DEFAULT_POLICY, partitions: int | None = None
) -> DataFrame:
    """Decide each user's requests in time order, feeding every win back into that user's
    frequency state (counters and win history) once its window is visible."""
    return packed_allocation(contexts, offer_bits.pack_offers(offers), policy, partitions).drop("winner_category")


def packed_allocation(
    contexts: DataFrame, packed: DataFrame, policy: Policy = DEFAULT_POLICY, partitions: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``closed_loop_allocation`` against offers that ``pack_offers`` stored before, with the winner's
    category and the requests' columns ``keep``."""
    ship_with_tasks(__name__, "adflow.config")
    n = partitions or int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size, same = offer_bits.join_keys(packed), ["log_id", "user_id", "ts_millis", *keep]
    # User '' has no state, so that its requests can go anywhere.
    part = F.pmod(F.hash("user_id", F.when(F.col("user_id") == "", F.col("log_id"))), F.lit(n))
    inputs = allocation_inputs(contexts, packed, keep).withColumn("part", part)
    everywhere = contexts.sparkSession.range(n).select(F.col("id").cast("int").alias("part"))
    competing = offer_bits.offer_places(packed).select(
        *size, "place", "campaign_id", "creative_id", "category", F.col("bid_price").cast("double").alias("bid_price"), "frequency_cap"
    )
    rows = inputs.unionByName(competing.crossJoin(everywhere), allowMissingColumns=True)
    ordered = rows.repartitionById(n, "part").sortWithinPartitions(F.col("place").isNull(), "user_id", "ts_millis", "log_id")
    schema = T.StructType([contexts.schema[c] for c in same] + [T.StructField(c, _TYPES[kind]) for c, kind in DECIDED.items()])
    return ordered.mapInArrow(_decide_partition(policy, size, same), schema)
