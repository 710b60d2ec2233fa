from adflow.config import Policy
from adflow.operators.allocation import allocation_inputs, closed_loop_allocation, packed_allocation
from adflow.operators.offer_bits import pack_offers


def _ctx(spark, rows):
    return spark.createDataFrame(
        rows,
        "log_id long, request_id string, user_id string, ts_millis long, banner_w int, banner_h int, "
        "bidfloor double, bcat array<string>, badv array<string>",
    )


def _offers(spark, rows):
    return spark.createDataFrame(
        rows,
        "creative_id string, campaign_id string, advertiser_id string, advertiser_domain string, "
        "category string, bid_price double, frequency_cap int, width int, height int",
    )


def test_wins_cap_later_requests_once_visible(spark):
    offers = _offers(spark, [("k1", "c1", "a", "a.com", "IAB1", 2.0, 1, 300, 250)])
    ctx = _ctx(spark, [(i, f"r{i}", "u", t, 300, 250, 0.0, [], []) for i, t in enumerate([1000, 2000, 11000, 12000])])
    out = {r.log_id: r for r in closed_loop_allocation(ctx, offers).collect()}
    assert [out[i].outcome for i in range(4)] == ["FILLED", "FILLED", "FILLED", "NO_FILL_FREQ_COMPSEP"]
    assert out[3].nbr == 202


def test_separation_and_empty_user(spark):
    offers = _offers(
        spark,
        [("k1", "c1", "a", "a.com", "IAB1", 3.0, 9, 300, 250), ("k2", "c2", "b", "b.com", "IAB1", 2.0, 9, 300, 250)],
    )
    rows = [(1, "r1", "u", 1000, 300, 250, 0.0, [], []), (2, "r2", "u", 20000, 300, 250, 0.0, [], [])]
    rows += [(3, "r3", "", 1000, 300, 250, 0.0, [], []), (4, "r4", "", 20000, 300, 250, 0.0, [], [])]
    out = {r.log_id: r for r in closed_loop_allocation(_ctx(spark, rows), offers).collect()}
    # The user's win of IAB1 separates both IAB1 campaigns a window later.
    assert out[1].outcome == "FILLED" and out[2].outcome == "NO_FILL_FREQ_COMPSEP"
    # The empty id is never capped or separated.
    assert out[3].outcome == "FILLED" and out[4].outcome == "FILLED"


def test_sliding_history_forgets_after_an_hour(spark):
    offers = _offers(spark, [("k1", "c1", "a", "a.com", "IAB1", 3.0, 9, 300, 250)])
    week = 7 * 86_400_000
    rows = [(1, "r1", "u", 1000, 300, 250, 0.0, [], []), (2, "r2", "u", week, 300, 250, 0.0, [], [])]
    last = {r.log_id: r.outcome for r in closed_loop_allocation(_ctx(spark, rows), offers).collect()}
    slide = {r.log_id: r.outcome for r in closed_loop_allocation(_ctx(spark, rows), offers, Policy(history_mode="sliding")).collect()}
    assert last[2] == "NO_FILL_FREQ_COMPSEP"
    assert slide[2] == "FILLED"


def test_requests_travel_without_their_candidates(spark):
    bids = [(f"k{i}", f"c{i}", "a", "a.com", f"IAB{i}", float(i // 2), 1, 300, 250) for i in range(200)]
    ctx = _ctx(spark, [(i, f"r{i}", "u", 20_000 * i, 300, 250, 30.0, ["IAB199"], []) for i in range(100)])
    inputs = allocation_inputs(ctx, pack_offers(_offers(spark, bids)))
    assert all(len(str(r.asDict())) < 400 for r in inputs.collect())
    # Each win takes its campaign away, so the bids go down two by two, beginning with the one not blocked.
    out = closed_loop_allocation(ctx, _offers(spark, bids)).orderBy("log_id").collect()
    assert [r.winner_price for r in out] == [float((198 - i) // 2) for i in range(100)]
    assert [r.candidates_after_freq_compsep for r in out] == [199 - i for i in range(100)]
    assert {(r.candidates_initial, r.candidates_after_blocking) for r in out} == {(200, 199)}
    assert [r.candidates_after_floor for r in out] == [139 - i for i in range(100)]


def test_decisions_bring_what_events_need(spark):
    packed = pack_offers(_offers(spark, [("k1", "c1", "a", "a.com", "IAB1", 2.0, 1, 300, 250)]))
    ctx = _ctx(spark, [(1, "r1", "u", 1000, 300, 250, 0.0, [], []), (2, "r2", "u", 2000, 1, 1, 0.0, [], [])])
    out = packed_allocation(ctx, packed, keep=["request_id"]).orderBy("log_id")
    assert [(r.request_id, r.winner_category, r.nbr) for r in out.collect()] == [("r1", "IAB1", None), ("r2", None, 200)]
