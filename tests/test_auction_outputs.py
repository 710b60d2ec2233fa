"""What auctions send out and look up, on rows made up for the tests."""

import json

from adflow.operators import auction as A
from adflow.operators import state as S
from adflow.plans import auctions, state_jobs


def test_bid_responses_name_the_winner_and_omit_what_is_empty(spark):
    schema = (
        "log_id long, request_id string, imp_id string, outcome string, nbr int, winner_price double, winner_creative_id string, "
        "winner_campaign_id string, winner_advertiser_id string, winner_category string"
    )
    rows = [(1, "r1", "i1", "FILLED", None, 2.5, "k1", "c1", "a1", "IAB1"), (2, "r2", "i2", "NO_FILL_FLOOR", 203, *(None,) * 5)]
    creatives = spark.createDataFrame([("k1", "c1", 300, 250, "<b>é</b>")], "id string, campaign_id string, width int, height int, markup string")
    out = {r.log_id: r for r in A.bid_responses(spark.createDataFrame(rows, schema), creatives).collect()}
    filled = json.loads(out[1].json)
    bid = filled["seatbid"][0]["bid"][0]
    assert bid.pop("id") and out[1].filled
    assert filled["id"] == "r1" and "nbr" not in filled and filled["seatbid"][0]["seat"] == "a1"
    assert bid == {"impid": "i1", "price": 2.5, "adid": "k1", "cid": "c1", "crid": "k1", "adm": "<b>é</b>", "cat": ["IAB1"], "w": 300, "h": 250}
    assert json.loads(out[2].json) == {"id": "r2", "nbr": 203} and not out[2].filled


def test_recent_categories_and_cap_pressure(spark):
    history = spark.createDataFrame(
        [("u", "c1", "IAB2", 5), ("u", "c2", "IAB2", 6), ("u", "c1", "IAB1", 7), ("", "c1", "iab1", 1)],
        "user_id string, campaign_id string, category string, score_ms long",
    )
    got = {r.user_id: (r.categories, r.entries) for r in S.recent_categories(history).collect()}
    assert got == {"u": (["IAB1", "IAB2"], 3), "": (["iab1"], 1)}
    counters = spark.createDataFrame([("u", "c1", 2), ("v", "c1", 3), ("w", "c1", 1), ("u", "gone", 9)], "user_id string, campaign_id string, count int")
    campaigns = spark.createDataFrame([("c1", 2), ("c2", 1)], "id string, frequency_cap int")
    pressure = [(r.campaign_id, r.users, r.capped, r.max_count, round(r.capped_share, 3)) for r in S.cap_pressure(counters, campaigns).collect()]
    assert pressure == [("c1", 3, 2, 3, 0.667)]


def test_lookup_before_an_auction(spark, tmp_path):
    """Counts are those of campaigns that fit the slot; user '' gets none."""
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    body = {"imp": [{"id": "1", "banner": {"w": 300, "h": 250}}]}
    users = {1: {"user": {"id": "u"}}, 2: {"user": {"id": ""}}, 3: {}, 4: {"user": {"buyeruid": "u"}}}
    put("bid_log", [(i, 1000 + i, json.dumps({"id": f"r{i}"} | body | user)) for i, user in users.items()], "log_id long, received_ms long, body string")
    put("advertisers", [("a1", "One", "one.com")], "id string, name string, domain string")
    campaigns = [(c, "a1", "IAB1", 1.0, 3, True) for c in ("c1", "c2", "c3")]
    put("campaigns", campaigns, "id string, advertiser_id string, category string, bid_price double, frequency_cap int, active boolean")
    creatives = [("k1", "c1", 300, 250, ""), ("k2", "c2", 728, 90, ""), ("k3", "c3", 300, 250, "")]
    put("creatives", creatives, "id string, campaign_id string, width int, height int, markup string")
    stored = [(f"freq:{u}:{c}", "string", None, "5", None, None) for u in ("u", "") for c in ("c1", "c2", "gone")]
    stored += [("winhistory:u", "zset", "gone:IAB9", None, 9.0, None)]
    put("kv_dump", stored, "key string, kind string, member string, value string, score double, ttl_ms long")
    got = {r.log_id: (r.user_id, r.freq_counts, r.recent_categories, r.state_available) for r in state_jobs.enrich_for_auction(spark, str(tmp_path)).collect()}
    known = ("u", {"c1": 5}, ["IAB9"], True)
    assert got == {1: known, 2: ("", {}, [], False), 3: ("anonymous", {}, [], True), 4: known}


def test_exported_responses_are_zipped_lines(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(auctions, "new_path", lambda _, name: f"{tmp_path}/{name}")
    lines = [r.json for r in auctions.bid_response_export(spark, sf001).collect()]
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/bid_responses").collect()) == sorted(lines)
    files = list((tmp_path / "bid_responses").glob("part-*"))
    assert sum(f.stat().st_size for f in files) < sum(map(len, lines)) / 2
