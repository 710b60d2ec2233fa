import random

from adflow.config import Policy
from adflow.operators import state as S
from adflow.plans import state_jobs

KV_SCHEMA = "key string, kind string, member string, value string, score double, ttl_ms bigint"


WIN = "user_id string, campaign_id string, category string, count bigint, window_end_ms bigint"
H = 3_600_000


def test_counter_expiry_restarts_on_every_write(spark):
    p = Policy()
    day = p.counter_ttl_ms
    rows = [("u", "a", "X", 1, 0), ("u", "a", "X", 1, 23 * H), ("u", "a", "X", 1, 46 * H)]
    rows += [("u", "b", "X", 1, 0), ("u", "b", "X", 1, day)]
    rows += [("u", "c", "X", 1, 0), ("u", "c", "X", 1, day + 10_000)]
    out = {r.campaign_id: (r["count"], r.resets) for r in S.frequency_counters(spark.createDataFrame(rows, WIN), p).collect()}
    assert out == {"a": (3, 0), "b": (2, 0), "c": (1, 1)}


def test_history_trim_is_inclusive(spark):
    rows = [("u", "a", "IAB1", 1, 0), ("u", "b", "IAB2", 1, H)]
    out = S.win_history(spark.createDataFrame(rows, WIN)).collect()
    assert [(r.category, r.size) for r in out] == [("IAB2", 1)]


def test_windows_and_late_events(spark):
    schema = (
        "ingest_seq bigint, ingest_ms bigint, kafka_partition int, kafka_offset bigint, user_id string, "
        "campaign_id string, creative_id string, category string, price double, ts_millis bigint"
    )
    ts = [1000, 2000, 3000, 4000, 5000, 12500, 9000, 14000, 8000]
    rows = [(i, i, 0, i, "u", "c", "k", "X", 1.0, t) for i, t in enumerate(ts)]
    rows.append((99, 99, 0, 99, None, None, None, None, None, None))  # a null-payload record
    log = spark.createDataFrame(rows, schema)
    labels = {r.ingest_seq: r.label for r in S.late_event_labels(log).collect()}
    assert labels[6] == "late_accepted" and labels[8] == "dropped"
    counts = {r.window_end_ms: r["count"] for r in S.impression_window_counts(log).collect()}
    assert counts == {10000: 6, 20000: 2}


def test_numbers_with_a_line_break_are_unreadable(spark):
    from adflow.functions.columns import strict_int

    texts = ["5", "-7", "٣", "5\n", "5\r", "\n5", " 5", "", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [5, -7, 3, None, None, None, None, None, None]


def rolled_by_hand(counters, history, windows, since, until):
    """The store's rules, one window after the other."""
    counters, history = dict(counters), dict(history)
    for end, user, campaign, category, count in sorted(windows):
        if not since < end <= until:
            continue
        old, expiry = counters.get((user, campaign), (0, None))
        if expiry is not None and expiry < end:
            old = 0
        counters[user, campaign] = (old + count, end + 86_400_000)
        history[user, campaign, category] = max(end, history.get((user, campaign, category), 0))
        history = {k: score for k, score in history.items() if k[0] != user or score > end - 3_600_000}
    return {k: v for k, v in counters.items() if v[1] is None or v[1] >= until}, history


def test_state_rolls_forward_like_the_store(spark):
    rng, hour = random.Random(5), 3_600_000
    users, campaigns = ["u1", "u2", "", "idle"], ["c1", "c2", "c3"]
    counters = {(u, c): (rng.randint(1, 9), rng.choice([None, 5 * hour, 20 * hour, 60 * hour])) for u in users for c in campaigns}
    history = {(u, c, "IAB1"): rng.randrange(-3 * hour, 0) + 4 * hour for u in users for c in campaigns}
    ends = {(rng.randrange(0, 60) * hour, u, c) for u in users[:3] for c in campaigns for _ in range(6)}
    ends |= {(20 * hour, "u1", "c1"), (4 * hour, "u1", "c1")}  # at an expiry, and at the start
    windows = [(end, u, c, rng.choice(["IAB1", "IAB2"]), rng.randint(1, 3)) for end, u, c in sorted(ends)]
    expected = rolled_by_hand(counters, history, windows, 4 * hour, 50 * hour)

    counted = spark.createDataFrame(windows, "window_end_ms long, user_id string, campaign_id string, category string, count long")
    state = (
        spark.createDataFrame([(*k, *v) for k, v in counters.items()], "user_id string, campaign_id string, count int, expires_at_ms long"),
        spark.createDataFrame([(*k, v) for k, v in history.items()], "user_id string, campaign_id string, category string, score_ms long"),
    )
    once = S.roll_forward(*state, counted, 4 * hour, 50 * hour)
    half = S.roll_forward(*state, counted, 4 * hour, 30 * hour)
    for got in (once, S.roll_forward(*half, counted, 30 * hour, 50 * hour)):
        assert {(r.user_id, r.campaign_id): (r["count"], r.expires_at_ms) for r in got[0].collect()} == expected[0]
        assert {(r.user_id, r.campaign_id, r.category): r.score_ms for r in got[1].collect()} == expected[1]


def test_stored_state_is_replaced_and_not_counted_twice(spark, sf001):
    log = spark.read.parquet(f"{sf001}/impression_log.parquet")
    whole = set(state_jobs.frequency_state_roll_forward(spark, sf001).collect())
    counters, history, as_of = state_jobs.stored_state(spark)
    assert as_of == state_jobs.DEFAULT_AS_OF_MS
    assert counters.count() + history.count() == len(whole) > 0
    before = set(counters.collect())
    state_jobs.advance_state(spark, (counters, history, as_of), log, as_of)
    again = state_jobs.stored_state(spark)
    assert set(again[0].collect()) == before and set(again[1].collect()) == set(history.collect())

    middle = as_of - 86_400_000
    state_jobs.frequency_state_roll_forward(spark, sf001, middle)
    state_jobs.advance_state(spark, state_jobs.stored_state(spark), log, as_of)
    assert set(state_jobs.stored_state(spark)[0].collect()) == before


def test_counts_of_each_size_are_found_once_for_a_user(spark):
    state = spark.createDataFrame([("u", {"c1": 1, "c2": 2, "c9": 5}), ("v", None)], "user_id string, freq_counts map<string,int>")
    offers = spark.createDataFrame([("c1", 300, 250), ("c2", 300, 250), ("c2", 728, 90)], "campaign_id string, width int, height int")
    found = {r.user_id: {(s.width, s.height): s.counts for s in r.by_size} for r in S.counts_by_size(state, offers).collect()}
    assert found["u"] == {(300, 250): {"c1": 1, "c2": 2}, (728, 90): {"c2": 2}}
    assert found["v"] == {(300, 250): None, (728, 90): None}
