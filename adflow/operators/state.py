"""Frequency state from impressions: late-event handling, windowed counts, counters with a
rolling expiry, win history trimmed on write, and per-user lookups for auctions.

Batch forms here are exact statements of what the streaming jobs in ``adflow.streaming``
maintain incrementally; both share these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY, MAX_BROADCAST_ROWS, Policy
from adflow.functions.columns import window_end
from adflow.schemas import IMPRESSION_LOG_EVENT_COLUMNS
from adflow.session import checked_broadcast

# Arrival-time bucket for the distributed running maximum. A second of the busiest topic fits in a task,
# and a year has 32 million.
ARRIVAL_BUCKET_MS = 1_000


def impression_records(impression_log: DataFrame) -> DataFrame:
    """Records with a payload (a null-payload record has every event column null)."""
    present = F.coalesce(*[F.col(c).cast("string") for c in IMPRESSION_LOG_EVENT_COLUMNS]).isNotNull()
    return impression_log.filter(present)


def distinct_impressions(impression_log: DataFrame) -> DataFrame:
    """Impressions with redeliveries removed: records equal in all event columns are one."""
    return impression_records(impression_log).select(*IMPRESSION_LOG_EVENT_COLUMNS).distinct()


def prior_max(
    df: DataFrame,
    value: str,
    arrival: str = "ingest_ms",
    tiebreak: str = "ingest_seq",
    bucket_ms: int = ARRIVAL_BUCKET_MS,
    out: str = "prior_max",
) -> DataFrame:
    """Add the largest ``value`` among rows that arrived strictly earlier, in the order
    (``arrival``, ``tiebreak``); null for the first row.

    A running maximum over one global order would put every row in one task. Instead rows are
    bucketed by arrival time: each bucket's maximum is a small table whose prefix maximum gives
    what every bucket inherits, and the running maximum inside a bucket is a window over that
    bucket alone.
    """
    b = df.withColumn("_bucket", F.floor(F.col(arrival) / F.lit(bucket_ms)).cast("bigint"))
    per_bucket = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    carry = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inner = Window.partitionBy("_bucket").orderBy(arrival, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_inner", F.max(value).over(inner))
    return b.join(carry, "_bucket", "left").withColumn(out, F.greatest("_inner", "_carry")).drop(
        "_bucket", "_inner", "_carry"
    )


def late_event_labels(impression_log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label each record 'on_time', 'late_accepted' or 'dropped'.

    With m the highest event time among records that arrived earlier and end the end of the
    record's window: on time if m < end + watermark delay, accepted late if
    m < end + watermark delay + allowed lateness, else dropped.
    """
    recs = prior_max(impression_records(impression_log), "ts_millis", out="m")
    end = window_end("ts_millis", policy.window_ms)
    label = (
        F.when(F.col("m").isNull() | (F.col("m") < F.col("window_end_ms") + policy.watermark_delay_ms), "on_time")
        .when(F.col("m") < F.col("window_end_ms") + policy.drop_after_ms, "late_accepted")
        .otherwise("dropped")
    )
    lateness = F.when(F.col("m").isNull() | (F.col("m") < F.col("ts_millis")), F.lit(0)).otherwise(
        F.col("m") - F.col("ts_millis")
    )
    return recs.withColumn("window_end_ms", end).withColumn("label", label).withColumn(
        "lateness_ms", lateness.cast("bigint")
    )


def window_counts(counted: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per (user_id, campaign_id, window): the count of the given events and the category of
    the one with the smallest (ts_millis, category). No de-duplication."""
    end = window_end("ts_millis", policy.window_ms)
    return (
        counted.withColumn("window_end_ms", end)
        .groupBy("user_id", "campaign_id", "window_end_ms")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min(F.struct("ts_millis", "category"))["category"].alias("category"),
        )
    )


def impression_window_counts(impression_log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts per user, campaign and 10 s window over every event that is not too late."""
    labelled = late_event_labels(impression_log, policy)
    return window_counts(labelled.filter(F.col("label") != "dropped"), policy)


def counter_lives(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Number each counter's lives in ``life``: a new one starts with a window that ends more than
    the TTL after the previous one."""
    w = Window.partitionBy("user_id", "campaign_id").orderBy("window_end_ms")
    gap = F.col("window_end_ms") - F.lag("window_end_ms").over(w)
    reset = F.coalesce((gap > policy.counter_ttl_ms).cast("int"), F.lit(0))
    return windows.withColumn("_reset", reset).withColumn("life", F.sum("_reset").over(w)).drop("_reset")


def frequency_counters(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counters from windowed counts: each window adds its count and restarts the expiry, so
    the counter resets when a window ends more than the TTL after the previous one.

    One row per (user_id, campaign_id): count since the last reset, last_write_ms,
    expires_at_ms and resets.
    """
    w = Window.partitionBy("user_id", "campaign_id").orderBy("window_end_ms")
    gap = F.col("window_end_ms") - F.lag("window_end_ms").over(w)
    df = windows.withColumn("_reset", F.coalesce((gap > policy.counter_ttl_ms).cast("int"), F.lit(0)))
    df = df.withColumn("_cum", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = df.groupBy("user_id", "campaign_id").agg(
        F.sum("count").alias("_total"),
        F.max(F.when(F.col("_reset") == 1, F.col("_cum") - F.col("count"))).alias("_base"),
        F.max("window_end_ms").alias("last_write_ms"),
        F.sum("_reset").cast("int").alias("resets"),
    )
    return out.select(
        "user_id",
        "campaign_id",
        (F.col("_total") - F.coalesce("_base", F.lit(0))).cast("bigint").alias("count"),
        "last_write_ms",
        (F.col("last_write_ms") + F.lit(policy.counter_ttl_ms)).alias("expires_at_ms"),
        "resets",
    )


def counters_as_of(windows: DataFrame, as_of_ms: int, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counters live at ``as_of_ms`` from the windows that ended by then."""
    c = frequency_counters(windows.filter(F.col("window_end_ms") <= as_of_ms), policy)
    return c.filter(F.lit(as_of_ms) - F.col("last_write_ms") <= policy.counter_ttl_ms).select(
        "user_id", "campaign_id", "count", "last_write_ms"
    )


def win_history(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each window writes (campaign, category) scored by its end; a member keeps its highest
    score, and every write trims the user's members more than the history span older. Final
    state: the members scored within the span before the user's latest window end, with the
    user's number of remaining members."""
    members = windows.groupBy("user_id", "campaign_id", "category").agg(
        F.max("window_end_ms").alias("score_ms")
    )
    by_user = Window.partitionBy("user_id")
    kept = members.withColumn("_latest", F.max("score_ms").over(by_user)).filter(
        F.col("score_ms") > F.col("_latest") - F.lit(policy.history_ms)
    )
    return kept.withColumn("size", F.count(F.lit(1)).over(by_user).cast("int")).drop("_latest")


def roll_forward(
    counters: DataFrame, history: DataFrame, windows: DataFrame, since_ms: int, until_ms: int, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Counters and win history at ``until_ms``, from those at ``since_ms`` and newer windows.

    counters: user_id, campaign_id, count and expires_at_ms (null: never). history: user_id,
    campaign_id, category, score_ms. Windows that ended by ``since_ms`` are in the state already and
    are passed over. A window adds to its counter, or starts it anew if that expired before the
    window's end, and restarts the expiry. Histories are trimmed only for users with new windows.
    """
    new = windows.where((F.col("window_end_ms") > since_ms) & (F.col("window_end_ms") <= until_ms))
    key = ["user_id", "campaign_id"]
    writes = counters.select(*key, F.lit(since_ms).cast("long").alias("at"), F.col("count").cast("long"), "expires_at_ms").union(
        new.select(*key, "window_end_ms", "count", F.col("window_end_ms") + F.lit(policy.counter_ttl_ms))
    )
    in_time = Window.partitionBy(*key).orderBy("at")
    expired = F.coalesce(F.lag("expires_at_ms").over(in_time) < F.col("at"), F.lit(False))
    lives = writes.withColumn("_new_life", expired.cast("int")).withColumn("_life", F.sum("_new_life").over(in_time))
    lives = lives.groupBy(*key, "_life").agg(F.sum("count").alias("count"), F.max_by("expires_at_ms", "at").alias("expires_at_ms"))
    # A life that another one followed had expired by then, so at most the last one is left.
    live = lives.where(F.col("expires_at_ms").isNull() | (F.col("expires_at_ms") >= until_ms)).drop("_life")

    member = [*key, "category"]
    entries = history.select(*member, "score_ms", F.lit(None).cast("long").alias("_won")).union(
        new.select(*member, "window_end_ms", "window_end_ms")
    )
    entries = entries.groupBy(*member).agg(F.max("score_ms").alias("score_ms"), F.max("_won").alias("_won"))
    entries = entries.withColumn("_latest", F.max("_won").over(Window.partitionBy("user_id")))
    kept = F.col("_latest").isNull() | (F.col("score_ms") > F.col("_latest") - F.lit(policy.history_ms))
    return live, entries.where(kept).select(*member, "score_ms")


def recent_categories(history: DataFrame) -> DataFrame:
    """Per user: distinct categories sorted by code point, and the number of history rows."""
    per_cat = history.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    return per_cat.groupBy("user_id").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        F.sum("_n").cast("int").alias("entries"),
    )


def user_state(
    counters: DataFrame,
    history: DataFrame,
    campaigns: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """One row per user: ``freq_counts`` (campaign to count) and sorted distinct
    ``recent_categories``.

    Restricting counters to ``campaigns`` (columns campaign_id and frequency_cap) and categories to
    ``categories`` (column category), for instance those of the inventory snapshot, bounds the size of
    each user's row by the inventory. ``campaigns`` also adds ``capped_campaigns``: those whose count
    has reached the cap.
    """
    c = counters.select("user_id", "campaign_id", F.col("count").cast("int").alias("count"))
    counts = F.map_from_entries(F.collect_list(F.struct("campaign_id", "count"))).alias("freq_counts")
    kept = [counts]
    if campaigns is not None:
        c = c.join(campaigns.select("campaign_id", "frequency_cap").distinct(), "campaign_id")
        capped = F.when(F.col("count") >= F.col("frequency_cap"), F.col("campaign_id"))
        kept.append(F.collect_list(capped).alias("capped_campaigns"))
    h = history.select("user_id", "category").distinct()
    if categories is not None:
        h = h.join(categories.select("category").distinct(), "category", "left_semi")
    cats_by_user = h.groupBy("user_id").agg(F.sort_array(F.collect_list("category")).alias("recent_categories"))
    return c.groupBy("user_id").agg(*kept).join(cats_by_user, "user_id", "full")


def counts_by_size(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``by_size`` to users' state: for each banner size (``width``, ``height``) of the offers the
    ``counts`` of its campaigns. Found once for a user, it serves all of the user's requests."""
    sizes = offers.groupBy("width", "height").agg(F.collect_set("campaign_id").alias("campaigns"))
    sizes = sizes.agg(F.collect_list(F.struct("width", "height", "campaigns")).alias("_sizes"))

    def counts(size):
        own = F.map_filter("freq_counts", lambda campaign, _: F.array_contains(size["campaigns"], campaign))
        return F.struct(size["width"].alias("width"), size["height"].alias("height"), own.alias("counts"))

    return state.crossJoin(sizes).withColumn("by_size", F.transform("_sizes", counts)).drop("_sizes")


def _empty_counts():
    return F.create_map().cast("map<string,int>")


def _empty_categories():
    return F.array().cast("array<string>")


def attach_user_state(requests: DataFrame, state: DataFrame | None) -> DataFrame:
    """Give each request its user's state, failing open.

    A request whose user id is '' (which the lookup rejects), or for which no state is
    supplied, gets an empty map and list and ``state_available`` false for ''. A user without
    stored state gets empty values.
    """
    if state is None:
        return requests.withColumn("freq_counts", _empty_counts()).withColumn(
            "recent_categories", _empty_categories()
        ).withColumn("state_available", F.lit(False))
    s = state.withColumnRenamed("user_id", "_su")  # its size grows with the users: the planner decides how to join
    joined = requests.join(s, (requests.user_id == s._su) & (requests.user_id != F.lit("")), "left").drop("_su")
    usable = F.col("user_id") != F.lit("")
    if "capped_campaigns" in state.columns:
        capped = F.when(usable, F.coalesce("capped_campaigns", _empty_categories())).otherwise(_empty_categories())
        joined = joined.withColumn("capped_campaigns", capped)
    return (
        joined.withColumn("freq_counts", F.when(usable, F.coalesce("freq_counts", _empty_counts())).otherwise(_empty_counts()))
        .withColumn(
            "recent_categories",
            F.when(usable, F.coalesce("recent_categories", _empty_categories())).otherwise(_empty_categories()),
        )
        .withColumn("state_available", usable)
    )


def cap_pressure(counters: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with stored counters: users, users at or over the cap, the largest count
    and the capped share."""
    caps = checked_broadcast(
        campaigns.select(F.col("id").alias("campaign_id"), "frequency_cap"), MAX_BROADCAST_ROWS
    )
    j = counters.join(caps, "campaign_id")
    return j.groupBy("campaign_id", "frequency_cap").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("count") >= F.col("frequency_cap")).alias("capped"),
        F.max("count").cast("int").alias("max_count"),
    ).withColumn("capped_share", F.col("capped") / F.col("users"))


def cap_overdelivery(windows: DataFrame, campaigns: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per campaign with counted impressions, those served beyond its frequency cap.

    Wins reach the auction late, so a user can get more impressions than the cap allows. Each life
    of a counter is held against the cap. User '' has no cap and isn't counted.
    """
    lives = (
        counter_lives(windows.where("user_id <> ''"), policy)
        .groupBy("user_id", "campaign_id", "life")
        .agg(F.sum("count").alias("count"))
    )
    caps = campaigns.select(F.col("id").alias("campaign_id"), "frequency_cap")
    excess = F.greatest(F.col("count") - F.col("frequency_cap"), F.lit(0))
    users = lives.join(caps, "campaign_id").groupBy("campaign_id", "frequency_cap", "user_id").agg(
        F.sum("count").alias("count"), F.sum(excess).alias("over"), F.max(excess).alias("most")
    )
    return users.groupBy("campaign_id", "frequency_cap").agg(
        F.sum("count").alias("impressions"),
        F.count("*").alias("users"),
        F.count_if(F.col("over") > 0).alias("users_over"),
        F.sum("over").alias("over_cap"),
        F.max("most").alias("max_over"),
        (F.sum("over") / F.sum("count")).alias("over_share"),
    )
