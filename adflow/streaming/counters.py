"""Frequency counters kept in Spark's state store, with timers for their expiry.

The stream of window counts (``impressions``) is read on by a second query. It keeps for each counter,
a user's of a campaign, its value and the windows that late impressions can still change. Calling a
task's Python code costs far more than changing a counter, so counters are dealt by hash into
``GROUPS`` groups, and each group is one entry of the state store with one timer. Expired counters
leave it.

Each batch writes the changes it made, which is all that a serving store needs to follow. A late
impression can change a window that was written before; then all changes of that counter from the
window on are written again, and ``since_ms`` says from when on they replace older ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adflow.config import DEFAULT_POLICY, Policy
from adflow.session import ship_with_tasks, write_table
from adflow.streaming.impressions import PARTIALS, read_batches

#: Groups of counters. A checkpoint belongs to one number of groups. A batch reads and writes the groups
#: that it touches, so there are more where many users have live counters and batches are small.
GROUPS = 1024
#: One element of each list for a counter; ``due_ms`` is when time alone changes it next. The lists from
#: ``owners`` on have one for each window that can still change: its counter's place, end, count and first
#: impression.
STATE = (
    "users array<string>, campaigns array<string>, totals array<long>, last_ms array<long>, resets array<int>, "
    "expired array<boolean>, due_ms array<long>, "
    "owners array<int>, ends array<long>, counts array<long>, firsts array<long>, categories array<string>"
)
CHANGES = "user_id string, campaign_id string, at_ms long, change string, count long, category string, resets int, since_ms long"
_COLUMNS = [field.split()[0] for field in CHANGES.split(", ")]


class Counter:
    """``total``, ``last`` and ``resets`` after the windows that can't change any more, and the ``windows``
    that can: by end, their count and their first impression's time and category."""

    __slots__ = ("total", "last", "resets", "expired", "due", "windows")

    def __init__(self, total=0, last=None, resets=0, expired=False, due=0):
        self.total, self.last, self.resets, self.expired, self.due = total, last, resets, expired, due
        self.windows: dict[int, list] = {}

    def add(self, added: list[tuple], seen: int, ttl_ms: int, settled_ms: int) -> list[tuple]:
        """Count impressions (end, count, first); return the changes from the earliest window on."""
        for end, n, first in added:
            known = self.windows.setdefault(end, [0, first])
            known[0] += n
            known[1] = min(known[1], first)
        since, rows, open_ = min(end for end, _, _ in added), [], {}
        total, at, lives = self.total, self.last, self.resets
        for end in sorted(self.windows):
            n, (_, category) = self.windows[end]
            if at is not None and end - at > ttl_ms:
                if end >= since and not (self.expired and at + ttl_ms < since):
                    rows.append((at + ttl_ms, "expired", 0, None, lives, since))
                total, lives = 0, lives + 1
            total, at = total + n, end
            if end >= since:
                rows.append((end, "set", total, category, lives, since))
            if end + settled_ms <= seen:
                self.total, self.last, self.resets = total, at, lives
            else:
                open_[end] = self.windows[end]
        self.windows, self.expired, self.due = open_, False, at + ttl_ms
        return rows

    def pass_time(self, ttl_ms: int, settled_ms: int) -> list[tuple] | None:
        """What ``due`` brings: the expiry, and later, if no late window came, None: nothing is left to know."""
        if self.expired:
            return None
        due = max(self.windows, default=self.last) + ttl_ms
        self.expired, self.due = True, due + settled_ms
        return [(due, "expired", 0, None, self.resets, due)]


def _read(state: GroupState) -> dict[tuple, Counter]:
    if not state.exists:
        return {}
    users, campaigns, *values, owners, ends, counts, firsts, categories = state.get
    counters = [Counter(*v) for v in zip(*values, strict=True)]
    for owner, end, n, first, category in zip(owners, ends, counts, firsts, categories, strict=True):
        counters[owner].windows[end] = [n, (first, category)]
    return dict(zip(zip(users, campaigns, strict=True), counters, strict=True))


def _store(state: GroupState, counters: dict[tuple, Counter]) -> None:
    if not counters:
        state.remove()
        return
    rows = [(*key, c.total, c.last, c.resets, c.expired, c.due) for key, c in counters.items()]
    windows = [(i, end, n, *first) for i, c in enumerate(counters.values()) for end, (n, first) in c.windows.items()]
    state.update((*map(list, zip(*rows, strict=True)), *(map(list, zip(*windows, strict=True)) if windows else [[]] * 5)))
    due = min(c.due for c in counters.values())
    state.setTimeoutTimestamp(max(due - 1, state.getCurrentWatermarkMs() + 1))


def counter_changes(ttl_ms: int, settled_ms: int):
    """The update of one group of counters. A window can't change any more once an impression
    ``settled_ms`` after its end was seen."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counters, rows = _read(state), []
        added: dict[tuple, list] = {}
        seen = 0
        if not state.hasTimedOut:
            for frame in frames:
                columns = (frame[c].tolist() for c in ("user_id", "campaign_id", "end_ms", "n", "first_ms", "category", "seen_ms"))
                for user, campaign, end, n, first, category, mark in zip(*columns, strict=True):
                    seen = max(seen, mark)
                    added.setdefault((user, campaign), []).append((end, n, (first, category)))
        for name, windows in added.items():
            changes = counters.setdefault(name, Counter()).add(windows, seen, ttl_ms, settled_ms)
            rows += [(*name, *change) for change in changes]
        now = state.getCurrentWatermarkMs()
        for name in [name for name, c in counters.items() if c.due <= now and name not in added]:
            changes = counters[name].pass_time(ttl_ms, settled_ms)
            if changes is None:
                del counters[name]
            else:
                rows += [(*name, *change) for change in changes]
        _store(state, counters)
        if rows:
            yield pd.DataFrame(dict(zip(_COLUMNS, zip(*rows, strict=True), strict=True)))

    return update


def run_counters(
    spark: SparkSession, root: str, checkpoint: str, policy: Policy = DEFAULT_POLICY, groups: int = GROUPS
) -> None:
    """Follow the window counts under ``root`` into ``changes``, from where ``checkpoint`` left off."""
    ship_with_tasks(__name__)
    source = spark.readStream.schema(PARTIALS).option("basePath", f"{root}/partials").parquet(f"{root}/partials/batch_id=*")
    # A row counts as seen one millisecond after the latest impression, so that none is as old as the watermark.
    rows = source.select(
        F.pmod(F.hash("user_id", "campaign_id"), F.lit(groups)).alias("group"),
        "user_id", "campaign_id", F.col("window_end_ms").alias("end_ms"), F.col("count").alias("n"),
        F.col("first.ts_millis").alias("first_ms"), F.coalesce("first.category", F.lit("")).alias("category"), "seen_ms",
        F.timestamp_millis(F.col("seen_ms") + 1).alias("seen"),
    ).withWatermark("seen", "1 millisecond")
    changes = rows.groupBy("group").applyInPandasWithState(
        counter_changes(policy.counter_ttl_ms, policy.drop_after_ms), CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    sink = changes.writeStream.foreachBatch(lambda batch, i: write_table(batch, f"{root}/changes/batch_id={i}") and None)
    sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def counter_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of every counter that holds after all batches so far, once."""
    changes = read_batches(spark, f"{root}/changes")
    later = Window.partitionBy("user_id", "campaign_id").orderBy(-F.col("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    replaced = F.coalesce(F.min("since_ms").over(later) <= F.col("at_ms"), F.lit(False))
    return changes.withColumn("_replaced", replaced).where("not _replaced").drop("_replaced", "since_ms", "batch_id")


def current_counters(changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each counter's last value, expired or not: count, last_write_ms, expires_at_ms and resets."""
    last = F.max_by(F.struct("at_ms", "count", "resets"), "at_ms").alias("last")
    counters = changes.where("change = 'set'").groupBy("user_id", "campaign_id").agg(last)
    return counters.select(
        "user_id", "campaign_id", "last.count", F.col("last.at_ms").alias("last_write_ms"),
        (F.col("last.at_ms") + F.lit(policy.counter_ttl_ms)).alias("expires_at_ms"), "last.resets",
    )
