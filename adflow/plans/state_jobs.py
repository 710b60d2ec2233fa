"""Jobs over impressions, the state dump and the state they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY
from adflow.operators import auction as A
from adflow.operators import requests as R
from adflow.operators import state as S
from adflow.operators.allocation import closed_loop_allocation as allocate
from adflow.operators.allocation import packed_allocation
from adflow.operators.asof import with_limits_as_of
from adflow.operators.offer_bits import pack_offers
from adflow.plans.common import offers, requests, snapshot
from adflow.schemas import DECISION_COLUMNS
from adflow.session import new_path, write_table
from adflow.sources import kv_state as KV
from adflow.sources.bid_requests import dealt_by_request
from adflow.sources.tables import read_table
from adflow.sources.versions import publish, published
from adflow.streaming.closed_loop import run_closed_loop
from adflow.streaming.counters import counter_history, current_counters, run_counters
from adflow.streaming.impressions import WindowCountSink, run_impression_stream
from adflow.streaming.sources import table_glob, topic_stream

# End of the two days the landed logs cover (2026-03-04T00:00:00Z), in epoch ms.
DEFAULT_AS_OF_MS = 1_772_582_400_000
# When the landed state dump was taken (2026-03-02T00:00:00Z).
DUMPED_AT_MS = 1_772_409_600_000


def state_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return KV.state_import(read_table(spark, data_dir, "kv_dump"))


def recent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.recent_categories(KV.import_history(read_table(spark, data_dir, "kv_dump")))


def cap_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    counters = KV.import_counters(read_table(spark, data_dir, "kv_dump"))
    return S.cap_pressure(counters, read_table(spark, data_dir, "campaigns")).select(
        "campaign_id", "frequency_cap", "users", "capped", "max_count", "capped_share"
    )


def late_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = S.late_event_labels(read_table(spark, data_dir, "impression_log"))
    return labels.select("ingest_seq", "window_end_ms", "label", "lateness_ms")


def _impression_stream(spark: SparkSession, data_dir: str) -> WindowCountSink:
    log = read_table(spark, data_dir, "impression_log")
    stream = topic_stream(spark, log.schema, table_glob(data_dir, "impression_log"))
    root = new_path(spark, "impression_state")
    return run_impression_stream(stream, root, f"{root}/_checkpoint", DEFAULT_POLICY)


def impression_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the impression log into 10 s windowed counts per user and campaign."""
    windows = _impression_stream(spark, data_dir).windows(spark)
    return windows.select("user_id", "campaign_id", "window_end_ms", "category", "count")


def _counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _impression_stream(spark, data_dir).root
    run_counters(spark, root, f"{root}/_counters", DEFAULT_POLICY)
    return counter_history(spark, root)


def frequency_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the impression log into counters and win history; stores both tables."""
    changes = write_table(_counter_stream(spark, data_dir), new_path(spark, "counter_changes"))
    windows = changes.where("change = 'set'").withColumnRenamed("at_ms", "window_end_ms")
    write_table(S.win_history(windows, DEFAULT_POLICY), new_path(spark, "win_history"))
    return write_table(current_counters(changes, DEFAULT_POLICY), new_path(spark, "counters"))


def frequency_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a frequency counter, expiries included, for a serving store to follow."""
    return _counter_stream(spark, data_dir).select("user_id", "campaign_id", "at_ms", "change", "count")


def _batch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.impression_window_counts(read_table(spark, data_dir, "impression_log"), DEFAULT_POLICY)


def frequency_state_rebuild(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Rebuild counters and win history from the whole impression log as of ``as_of_ms``, and
    replace the stored frequency state."""
    windows = write_table(_batch_windows(spark, data_dir), new_path(spark, "window_counts"))
    counters = S.counters_as_of(windows, as_of_ms, DEFAULT_POLICY)
    history = S.win_history(windows.filter(F.col("window_end_ms") <= as_of_ms), DEFAULT_POLICY)
    counters = counters.withColumn("expires_at_ms", F.col("last_write_ms") + F.lit(DEFAULT_POLICY.counter_ttl_ms))
    return store_state(spark, counters, history.drop("size"), as_of_ms)[0].drop("expires_at_ms")


def store_state(spark: SparkSession, counters: DataFrame, history: DataFrame, as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """Replace the stored frequency state: both tables, and the time up to which windows are in it."""
    as_of = spark.range(1).select(F.lit(as_of_ms).cast("long").alias("as_of_ms"))
    written = publish(spark, "frequency_state", {"counters": counters, "history": history, "as_of": as_of})
    return written["counters"], written["history"]


def stored_state(spark: SparkSession) -> tuple[DataFrame, DataFrame, int] | None:
    """The stored counters and win history, and the time they hold for; None if there are none."""
    found = published(spark, "frequency_state", ["counters", "history", "as_of"])
    return found and (found[0], found[1], found[2].first().as_of_ms)


def advance_state(
    spark: SparkSession, state: tuple[DataFrame, DataFrame, int], impression_log: DataFrame, until_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Carry a state forward to ``until_ms`` and store it, for the next run to start from.

    Only impressions since the state's own time are read: an older one can't make a newer one late.
    Windows that the state holds already aren't counted again, so a repeated run changes nothing.
    """
    counters, history, since_ms = state
    recent = impression_log.where(F.col("ts_millis") >= since_ms - DEFAULT_POLICY.window_ms)
    windows = write_table(S.impression_window_counts(recent, DEFAULT_POLICY), new_path(spark, "window_counts"))
    counters, history = S.roll_forward(counters, history, windows, since_ms, until_ms, DEFAULT_POLICY)
    return store_state(spark, counters, history, max(since_ms, until_ms))


def dumped_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Counters and win history of the landed dump, and when it was taken."""
    kv = read_table(spark, data_dir, "kv_dump")
    counters = KV.import_counters(kv, keep=("ttl_ms",)).withColumn("expires_at_ms", F.col("ttl_ms") + F.lit(DUMPED_AT_MS))
    return counters, KV.import_history(kv), DUMPED_AT_MS


def frequency_state_roll_forward(spark: SparkSession, data_dir: str, until_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Carry the dumped frequency state forward over the impressions logged since the dump."""
    dumped = dumped_state(spark, data_dir)
    counters, history = advance_state(spark, dumped, read_table(spark, data_dir, "impression_log"), until_ms)
    nothing = F.lit(None)
    return counters.select(
        F.lit("counter").alias("kind"), "user_id", "campaign_id", nothing.cast("string").alias("category"), "count",
        "expires_at_ms", nothing.cast("long").alias("score_ms"),
    ).union(history.select(
        F.lit("history"), "user_id", "campaign_id", "category", nothing.cast("long"), nothing.cast("long"), "score_ms"
    ))


def win_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win history from the windowed counts; writes the win-history table."""
    hist = S.win_history(_batch_windows(spark, data_dir), DEFAULT_POLICY)
    return write_table(
        hist.select("user_id", "campaign_id", "category", "score_ms", "size"), new_path(spark, "win_history")
    )


def state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters and win history from the impression log, as key/value rows."""
    windows = write_table(_batch_windows(spark, data_dir), new_path(spark, "window_counts"))
    return KV.state_export(S.frequency_counters(windows), S.win_history(windows))


def dump_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user state from the dump, bounded by the snapshot's campaigns and categories."""
    kv = read_table(spark, data_dir, "kv_dump")
    snap = snapshot(spark, data_dir)
    return S.user_state(KV.import_counters(kv), KV.import_history(kv), snap, snap)


def _stateful_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their users' state, dealt by request again so that an active user's are spread."""
    return dealt_by_request(S.attach_user_state(R.auction_requests(requests(spark, data_dir)), dump_state(spark, data_dir)))


def auction_decisions_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every valid request with caps and separation from the state dump; writes the
    decisions with a flag for requests that ran without state."""
    ctx = _stateful_contexts(spark, data_dir)
    d = A.run_auction(ctx, offers(spark, data_dir), with_state=True, seed=DEFAULT_POLICY.seed)
    written = write_table(d.select(*DECISION_COLUMNS, "state_available"), new_path(spark, "auction_decisions_state"))
    return written.select(*DECISION_COLUMNS)


def enrich_for_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: the user's counts for the campaigns of its slot size, and all recent
    categories; unusable for user ''."""
    kv = read_table(spark, data_dir, "kv_dump")
    snap = snapshot(spark, data_dir)
    state = S.user_state(KV.import_counters(kv), KV.import_history(kv), campaigns=snap)
    state = S.counts_by_size(state, offers(spark, data_dir))
    ctx = S.attach_user_state(R.valid_requests(requests(spark, data_dir)), state)
    own = F.filter("by_size", lambda s: (s["width"] == F.col("banner_w")) & (s["height"] == F.col("banner_h")))
    return ctx.select(
        "log_id",
        "user_id",
        F.coalesce(F.get(own, 0)["counts"], F.create_map().cast("map<string,int>")).alias("freq_counts"),
        "recent_categories",
        "state_available",
    )


def frequency_cap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblocked candidates with the user's stored count and whether it is under the cap."""
    ctx = _stateful_contexts(spark, data_dir)
    c = A.candidates(ctx, offers(spark, data_dir), keep=["log_id", "user_id", "bcat", "badv", "freq_counts"])
    c = c.filter(A.blocking_rule(A.CANDIDATE))
    count = F.coalesce(F.try_element_at("freq_counts", F.col("campaign_id")), F.lit(0))
    return c.select(
        "log_id",
        "creative_id",
        "user_id",
        "campaign_id",
        count.alias("count"),
        "frequency_cap",
        (count < F.col("frequency_cap")).alias("kept"),
    )


def competitive_separation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblocked candidates whose category the user recently won."""
    ctx = _stateful_contexts(spark, data_dir)
    c = A.candidates(ctx, offers(spark, data_dir), keep=["log_id", "bcat", "badv", "recent_categories"])
    c = c.filter(A.blocking_rule(A.CANDIDATE))
    recent = F.coalesce(F.array_contains("recent_categories", F.col("category")), F.lit(False))
    return c.select("log_id", "creative_id", "category", recent.alias("recent"), (~recent).alias("kept"))


AS_OF_COLUMNS = [
    "log_id", "user_id", "outcome", "nbr", "winner_campaign_id", "winner_price",
    "candidates_initial", "candidates_after_blocking", "candidates_after_freq_compsep", "candidates_after_floor",
]


def as_of_contexts(
    spark: SparkSession, contexts: DataFrame, impression_log: DataFrame, caps: DataFrame, mode: str | None = None,
    packed: DataFrame | None = None,
) -> DataFrame:
    """Requests with the limits that the impression log had made visible by their receive time. Window
    counts are stored first, since they are read more than once. caps: campaigns with their caps; packed:
    the offers that the requests will be decided against."""
    windows = write_table(S.impression_window_counts(impression_log, DEFAULT_POLICY), new_path(spark, "window_counts"))
    caps = caps.select("campaign_id", "frequency_cap")
    return dealt_by_request(with_limits_as_of(contexts, windows, caps, DEFAULT_POLICY, mode, packed=packed))


def as_of_decisions(spark: SparkSession, data_dir: str, mode: str | None = None) -> DataFrame:
    """Wide decision rows for every valid request, each with the state of its own time."""
    contexts = R.auction_requests(requests(spark, data_dir))
    packed = pack_offers(offers(spark, data_dir))
    contexts = as_of_contexts(
        spark, contexts, read_table(spark, data_dir, "impression_log"), snapshot(spark, data_dir), mode, packed
    )
    return A.run_packed_auction(contexts, packed, with_state=True, seed=DEFAULT_POLICY.seed)


def state_as_of_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each logged request with the state visible at its receive time, built from the
    impression log (history relative to the user's latest visible win)."""
    return as_of_decisions(spark, data_dir, "last_write").select(*AS_OF_COLUMNS)


def state_as_of_auction_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``state_as_of_auction`` with recent categories over a sliding hour."""
    return as_of_decisions(spark, data_dir, "sliding").select(*AS_OF_COLUMNS)


def stream_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the bid log read as a stream with the dump's state, once per log_id."""
    from adflow.streaming.auction_stream import run_auction_stream

    log = read_table(spark, data_dir, "bid_log")
    stream = topic_stream(spark, log.schema, table_glob(data_dir, "bid_log"))
    root = new_path(spark, "auction_stream")
    sink = run_auction_stream(stream, root, f"{root}/_checkpoint", offers(spark, data_dir), dump_state(spark, data_dir))
    return sink.decisions(spark).select(
        "log_id", "request_id", "user_id", "ts_millis", "outcome", "nbr", "winner_campaign_id", "winner_price",
        "candidates_initial", "candidates_after_blocking", "candidates_after_freq_compsep", "candidates_after_floor",
    )


def closed_loop_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each user's logged requests in time order, every win capping and separating
    that user's later requests once its window is visible."""
    ctx = R.auction_requests(requests(spark, data_dir))
    return allocate(ctx, offers(spark, data_dir), DEFAULT_POLICY)


def closed_loop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed loop over the bid log read as a stream, whatever the order of its lines."""
    log = read_table(spark, data_dir, "bid_log")
    stream = topic_stream(spark, log.schema, table_glob(data_dir, "bid_log"))
    root = new_path(spark, "closed_loop_stream")
    sink = run_closed_loop(stream, root, f"{root}/_checkpoint", offers(spark, data_dir), DEFAULT_POLICY)
    return sink.decisions(spark).select(*DECISION_COLUMNS)


def closed_loop_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the closed loop's own wins through the as-of auction, which must decide alike."""
    contexts = write_table(R.auction_requests(requests(spark, data_dir)), new_path(spark, "auction_requests"))
    packed = pack_offers(offers(spark, data_dir))
    loop = write_table(packed_allocation(contexts, packed, DEFAULT_POLICY), new_path(spark, "closed_loop"))
    impressions = loop.where("outcome = 'FILLED'").select(
        F.col("log_id").alias("ingest_seq"), F.col("ts_millis").alias("ingest_ms"), "user_id",
        F.col("winner_campaign_id").alias("campaign_id"), F.col("winner_creative_id").alias("creative_id"),
        F.col("winner_category").alias("category"), F.col("winner_price").alias("price"), "ts_millis",
    )
    again = as_of_contexts(spark, contexts, impressions, snapshot(spark, data_dir), packed=packed)
    again = A.run_packed_auction(again, packed, with_state=True, seed=DEFAULT_POLICY.seed)
    again = again.select(
        "log_id", F.col("outcome").alias("replay_outcome"), F.col("winner_price").alias("replay_price"),
        F.col("candidates_after_freq_compsep").alias("replay_after_freq_compsep"),
        F.col("candidates_after_floor").alias("replay_after_floor"),
    )
    pairs = [
        ("outcome", "replay_outcome"), ("winner_price", "replay_price"),
        ("candidates_after_freq_compsep", "replay_after_freq_compsep"), ("candidates_after_floor", "replay_after_floor"),
    ]
    agree = F.lit(True)
    for first, second in pairs:
        agree = agree & F.col(first).eqNullSafe(F.col(second))
    return loop.join(again, "log_id").select(
        "log_id", "user_id", "outcome", "winner_campaign_id", "winner_price", "candidates_after_freq_compsep",
        "candidates_after_floor", *[second for _, second in pairs], agree.alias("reproduced"),
    )
