from pyspark.sql import functions as F

from adflow.operators import auction as A
from adflow.plans import auctions as J
from adflow.plans.oracles import statements
from tests.helpers import assert_same_rows


def test_decisions_match_sql(spark, sf01):
    df = J.auction_decisions(spark, sf01)
    assert_same_rows(df, statements()["auction_decisions"], sf01)


def test_one_decision_per_valid_request(spark, odd):
    d = J.decisions(spark, odd)
    assert d.count() == d.select("log_id").distinct().count()
    bad = d.filter(
        (F.col("candidates_after_blocking") > F.col("candidates_initial"))
        | (F.col("candidates_after_freq_compsep") > F.col("candidates_after_blocking"))
        | (F.col("candidates_after_floor") > F.col("candidates_after_freq_compsep"))
    )
    assert bad.count() == 0


def _ctx(spark, rows):
    schema = (
        "log_id long, request_id string, user_id string, banner_w int, banner_h int, bidfloor double, "
        "bcat array<string>, badv array<string>"
    )
    return spark.createDataFrame(rows, schema)


def _offers(spark, rows):
    schema = (
        "creative_id string, campaign_id string, advertiser_id string, advertiser_domain string, "
        "category string, bid_price double, frequency_cap int, width int, height int"
    )
    return spark.createDataFrame(rows, schema)


def test_stage_outcomes(spark):
    offers = _offers(
        spark,
        [
            ("k1", "c1", "a1", "a.com", "IAB13-1", 2.0, 5, 300, 250),
            ("k2", "c2", "a2", "b.com", "IAB2", 4.5, 5, 300, 250),
            ("k3", "c3", "a3", "c.com", "IAB3", 1.0, 0, 728, 90),
            ("k4", "c4", "a4", "d.com", "IAB4", 0.5, 3, 160, 600),
        ],
    )
    ctx = _ctx(
        spark,
        [
            (1, "r1", "u", 300, 250, 0.0, [], []),  # highest bid wins
            (2, "r2", "u", 300, 250, 0.0, ["IAB13", "IAB2"], ["a.com"]),  # all blocked
            (3, "r3", "u", 728, 90, 0.0, [], []),  # cap 0 never serves
            (4, "r4", "u", 160, 600, 1.0, [], []),  # under the floor
            (5, "r5", "u", 1, 1, 0.0, [], []),  # no creative of that size
            (6, "r6", "u", 300, 250, 0.0, ["IAB13"], []),  # IAB13 does not block IAB13-1
        ],
    )
    out = {r.log_id: r for r in A.run_auction(ctx, offers).collect()}
    assert (out[1].outcome, out[1].winner_price, out[1].nbr) == ("FILLED", 4.5, None)
    assert (out[2].outcome, out[2].nbr) == ("NO_FILL_BLOCKING", 201)
    assert (out[3].outcome, out[3].nbr) == ("NO_FILL_FREQ_COMPSEP", 202)
    assert (out[4].outcome, out[4].nbr) == ("NO_FILL_FLOOR", 203)
    assert (out[5].outcome, out[5].nbr, out[5].candidates_initial) == ("NO_FILL_BLOCKING", 200, 0)
    assert out[6].candidates_after_blocking == 2


def test_tie_break_is_stable(spark):
    offers = _offers(spark, [(f"k{i}", f"c{i}", "a", "a.com", "IAB1", 5.0, 5, 300, 250) for i in range(3)])
    ctx = _ctx(spark, [(i, f"r{i}", "u", 300, 250, 0.0, [], []) for i in range(50)])
    first = {r.log_id: r.winner_creative_id for r in A.run_auction(ctx, offers, seed=7).collect()}
    again = {r.log_id: r.winner_creative_id for r in A.run_auction(ctx.repartition(5), offers, seed=7).collect()}
    assert first == again
    assert len(set(first.values())) == 3


def test_custom_rules_past_the_floor(spark):
    offers = _offers(spark, [("k1", "c1", "a", "a.com", "IAB1", 5.0, 5, 300, 250)])
    ctx = _ctx(spark, [(1, "r1", "u", 300, 250, 0.0, [], [])])
    rules = A.standard_rules(False) + [(None, lambda o: o["bid_price"] > 10)]
    r = A.apply_rules(ctx, offers, rules).collect()[0]
    assert (r.outcome, r.nbr, r.first_empty_stage) == ("NO_FILL_OTHER", 0, "stage-3")


def test_cap_separation_and_empty_user(spark):
    from adflow.operators import state as S

    offers = _offers(
        spark,
        [
            ("k1", "c1", "a1", "a.com", "IAB1", 3.0, 2, 300, 250),
            ("k2", "c2", "a2", "b.com", "IAB2", 2.0, 2, 300, 250),
            ("k3", "c3", "a3", "c.com", "IAB3", 1.0, 2, 300, 250),
        ],
    )
    users = ["new", "under", "capped", "recent", "both", ""]
    ctx = _ctx(spark, [(k, f"r{k}", u, 300, 250, 0.0, [], []) for k, u in enumerate(users)])
    state = spark.createDataFrame(
        [
            ("under", {"c1": 1}, []),
            ("capped", {"c1": 2}, []),
            ("recent", {}, ["IAB1"]),
            ("both", {"c1": 5, "c2": 2}, ["IAB3"]),
            ("", {"c1": 9}, ["IAB2"]),
        ],
        "user_id string, freq_counts map<string,int>, recent_categories array<string>",
    )
    rows = A.run_auction(S.attach_user_state(ctx, state), offers, with_state=True).collect()
    got = {r.user_id: (r.outcome, r.winner_campaign_id, r.candidates_after_freq_compsep) for r in rows}
    assert got == {
        "new": ("FILLED", "c1", 3),
        "under": ("FILLED", "c1", 3),
        "capped": ("FILLED", "c2", 2),
        "recent": ("FILLED", "c2", 2),
        "both": ("NO_FILL_FREQ_COMPSEP", None, 0),
        "": ("FILLED", "c1", 3),
    }
