"""Reports and dashboard arithmetic on small hand-made tables, with expected values worked out by hand."""

from datetime import date

import pytest

from adflow.operators import auction as A
from adflow.operators import metrics as M
from adflow.operators import reports as RP
from adflow.operators import state as S
from adflow.plans import state_jobs

H = 3_600_000
FUNNEL = (
    "ts_millis long, candidates_initial int, candidates_after_blocking int, "
    "candidates_after_freq_compsep int, candidates_after_floor int"
)


def rows(df, *key):
    return {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in df.collect()}


def test_funnel_counts_only_requests_that_reached_a_stage(spark):
    d = spark.createDataFrame([(5, 4, 3, 2, 1), (H - 1, 2, 0, 0, 0), (H, 0, 0, 0, 0)], FUNNEL)
    out = rows(RP.auction_funnel_by_hour(d), "hour_start_ms", "stage")
    assert out[0, "initial"] == (2, 6, 0, 3.0)
    assert out[0, "blocking"] == (2, 3, 1, 1.5)
    assert out[0, "freq+compsep"] == (1, 2, 0, 2.0)
    assert out[0, "selection"] == (1, 1, 0, 1.0)
    assert out[H, "initial"] == (1, 0, 1, 0.0)
    assert out[H, "floor"] == (0, 0, 0, None)
    assert len(out) == 10


def test_reconciliation_counts_redeliveries_once_and_groups_nulls(spark):
    events = spark.createDataFrame(
        [(1, 1, 0, 1, "r1", 0, "FILLED", "c", 2.0), (2, 9, 0, 2, "r1", 0, "FILLED", "c", 2.0),
         (3, 1, 0, 3, "r2", 0, "FILLED", "c", None), (4, 1, 0, 4, "r3", 0, "NO_FILL_FLOOR", None, None)],
        "ingest_seq long, ingest_ms long, kafka_partition int, kafka_offset long, request_id string, ts_millis long, "
        "outcome string, winner_campaign_id string, winner_price double",
    )
    shown = spark.createDataFrame([(0, "c", 4.0), (None, None, 1.0)], "ts_millis long, campaign_id string, price double")
    out = rows(RP.win_impression_reconciliation(events, shown), "day", "campaign_id")
    assert out == {(date(1970, 1, 1), "c"): (2, 1, 1, 0.002, 0.004), (None, None): (0, 1, -1, 0.0, 0.001)}


def test_over_delivery_holds_each_counter_life_against_the_cap(spark):
    day = 24 * H
    wins = [("u", "c", 3, 0), ("u", "c", 2, H), ("u", "c", 4, H + day + 1), ("v", "c", 1, 0), ("", "c", 9, 0), ("u", "gone", 9, 0)]
    windows = spark.createDataFrame(wins, "user_id string, campaign_id string, count long, window_end_ms long")
    campaigns = spark.createDataFrame([("c", 3), ("unseen", 1)], "id string, frequency_cap int")
    assert rows(S.cap_overdelivery(windows, campaigns), "campaign_id") == {("c",): (3, 10, 2, 1, 3, 2, 0.3)}


def samples(spark, series):
    """Metric samples from {(metric, labels): [(ts, value), ...]}, each of them twice."""
    data = [(m, [dict(zip(("key", "value"), kv)) for kv in labels], t, float(v)) for (m, labels), s in series.items() for t, v in s * 2]
    return spark.createDataFrame(data, "metric string, labels array<struct<key:string,value:string>>, ts_millis long, value double")


def test_rate_counts_a_restart_from_zero(spark):
    series = {("x_count", (("job", "a"),)): [(1_000, 10), (31_000, 40), (61_000, 5)], ("gauge", (("job", "a"),)): [(1_000, 1), (2_000, 2)]}
    out = rows(M.counter_rate(samples(spark, series), range_ms=120_000), "ts_ms")
    # The drop from 40 to 5 is a restart, so the second increase is 5.
    assert {t: r[:2] for (t,), r in out.items()} == {60_000: ("x_count{job=a}", 1.0), 120_000: ("x_count{job=a}", 35 / 60)}


def test_load_test_interpolates_latency_and_checks_targets(spark):
    name, at = "adserver_request_duration_seconds", (("instance", "i"), ("outcome", "filled"))
    err = (("instance", "i"), ("outcome", "error"))
    series = {
        (f"{name}_count", at): [(0, 0), (10_000, 90)],
        (f"{name}_count", err): [(0, 5), (10_000, 10)],
        (f"{name}_sum", at): [(0, 0), (10_000, 0.95)],
        (f"{name}_bucket", (*at, ("le", "0.004"))): [(0, 0), (10_000, 50)],
        (f"{name}_bucket", (*at, ("le", "0.01"))): [(0, 0), (10_000, 100)],
        (f"{name}_bucket", (*at, ("le", "+Inf"))): [(0, 0), (10_000, 100)],
    }
    (r,) = M.load_test_report(samples(spark, series)).collect()
    # The error series grows from 5 to 10: 5 errors of 95 requests.
    assert (r.start_ms, r.end_ms, r.requests, r.requests_per_s) == (0, 10_000, 95.0, 9.5)
    assert (r.error_share, r.mean_s, r.p50_s) == pytest.approx((5 / 95, 0.01, 0.004))
    assert r.p95_s == pytest.approx(0.0094) and r.p99_s == pytest.approx(0.00988) and r.meets_target


def test_heap_sums_latest_samples_by_service(spark):
    def heap(instance):
        return ("jvm_memory_used_bytes", (("area", "heap"), ("instance", instance), ("service", "s")))

    series = {heap("a"): [(1_000, 5), (50_000, 7)], heap("b"): [(2_000, 1)]}
    out = rows(M.gauge_sum_at_steps(samples(spark, series), "jvm_memory_used_bytes", {"area": "heap"}, "service"), "ts_ms", "service")
    assert out[60_000, "s"] == (8.0,) and out[300_000, "s"] == (8.0,) and (360_000, "s") not in out


def test_reports_by_size_and_site(spark):
    d = spark.createDataFrame(
        [("300x250", "s1", "FILLED", None, 2.0, 1.0), ("300x250", "s1", "NO_FILL_FLOOR", 203, None, None), ("1x1", "s2", "NO_FILL_BLOCKING", 200, None, 0.5)],
        "slot_size string, site_id string, outcome string, nbr int, winner_price double, bidfloor double",
    )
    assert rows(RP.win_price_by_size(d), "slot_size") == {("300x250",): (2, 1, 0.5, 2.0, 2.0, 0), ("1x1",): (1, 0, 0.0, None, None, 1)}
    assert rows(RP.floor_loss_by_site(d), "site_id") == {("s1",): (2, 1, 1, 0.5, 0.5), ("s2",): (1, 0, 0, 0.0, 0.5)}


def test_forecast_follows_new_campaigns_through_the_stages(spark):
    offers = spark.createDataFrame(
        [("old", "k0", "IAB1", 2.0, 5, 300, 250), ("tied", "k1", "IAB2", 2.0, 5, 300, 250), ("tied", "k2", "IAB2", 2.0, 5, 300, 250),
         ("blocked", "k3", "IAB3", 9.0, 5, 300, 250), ("capped", "k4", "IAB4", 9.0, 1, 300, 250)],
        "campaign_id string, creative_id string, category string, bid_price double, frequency_cap int, width int, height int",
    ).selectExpr("*", "'a.com' advertiser_domain", "'a' advertiser_id")
    contexts = spark.createDataFrame(
        [(1, "u", 300, 250, 0.0, ["IAB3"], [], {"capped": 1}, []), (2, "u", 300, 250, 3.0, ["IAB3"], [], {"capped": 1}, ["IAB9"])],
        "log_id long, user_id string, banner_w int, banner_h int, bidfloor double, bcat array<string>, badv array<string>, "
        "freq_counts map<string,long>, recent_categories array<string>",
    )
    new = spark.createDataFrame([("tied",), ("blocked",), ("capped",), ("idle",)], "campaign_id string")
    assert rows(A.campaign_forecast(contexts, offers, new), "campaign_id") == {
        ("tied",): (2, 2, 2, 1, 1, 1), ("blocked",): (2, 0, 0, 0, 0, 0), ("capped",): (2, 2, 0, 0, 0, 0), ("idle",): (0,) * 6,
    }


def test_closed_loop_reproduces_itself(spark, sf001):
    out = state_jobs.closed_loop_fixed_point(spark, sf001)
    assert out.where("not reproduced").count() == 0
