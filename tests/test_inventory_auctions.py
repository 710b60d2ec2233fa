"""Auctions on changing inventories, held against plain Python on rows made up for the tests."""

import random

from pyspark.sql import functions as F

from adflow.operators import offer_bits
from adflow.operators import reports as RP
from adflow.plans import inventory_auctions as J
from adflow.plans import inventory_jobs, state_jobs
from adflow.sources.inventory_feed import STORED, feed_versions

OFFERS = (
    "creative_id string, campaign_id string, advertiser_id string, advertiser_domain string, category string, "
    "bid_price double, frequency_cap int, width int, height int"
)
CONTEXTS = (
    "log_id long, user_id string, site_id string, banner_w int, banner_h int, bidfloor double, bcat array<string>, "
    "badv array<string>, capped_campaigns array<string>, recent_categories array<string>"
)
RULES = ["category_block", "advertiser_block", "frequency_cap", "separation", "floor"]


def best_price(request, offers, off=None):
    _, _, _, w, h, floor, bcat, badv, capped, recent = request
    left = [
        bid for _, campaign, _, domain, category, bid, cap, ow, oh in offers
        if (ow, oh) == (w, h)
        and (off == "category_block" or category not in bcat)
        and (off == "advertiser_block" or domain not in badv)
        and (off == "frequency_cap" or (cap > 0 and campaign not in capped))
        and (off == "separation" or category not in recent)
        and (off == "floor" or floor <= 0 or bid >= floor)
    ]
    return max(left, default=None)


def test_prices_without_each_rule(spark):
    rng = random.Random(3)
    offers = [  # more offers than one word holds, with many equal bids
        (f"k{i}", f"c{i // 2}", "a", f"d{i // 2 % 5}.com", f"IAB{i // 2 % 7}", (i // 2 % 9) / 2 + 0.5, i // 2 % 4, 300, 250) for i in range(150)
    ]
    some = lambda names, most: rng.sample(names, rng.randint(0, most))
    requests = [
        (i, "u", f"s{i % 3}", 300, rng.choice([250, 250, 250, 1]), rng.choice([0.0, -1.0, 2.0, 4.5, 9.0]),
         some([f"IAB{k}" for k in range(8)], 7), some([f"d{k}.com" for k in range(5)], 4),
         some([f"c{k}" for k in range(80)], 60), some([f"IAB{k}" for k in range(7)], 5))
        for i in range(300)
    ]
    packed = offer_bits.pack_offers(spark.createDataFrame(offers, OFFERS))
    prices = offer_bits.prices_without_rules(spark.createDataFrame(requests, CONTEXTS), packed)
    got = {r.log_id: (r.price, {o.rule: o.price for o in r["without"]}) for r in prices.collect()}
    assert got == {r[0]: (best_price(r, offers), {rule: best_price(r, offers, rule) for rule in RULES}) for r in requests}

    costs = {(r.site_id, r.rule): r for r in RP.rule_cost_by_site(prices).collect()}
    assert len(costs) == 15 and all(costs[s, "floor"].raised == 0 for s in ("s0", "s1", "s2"))
    own = [r for r in requests if r[2] == "s1"]
    extra = sum(best_price(r, offers) is None and best_price(r, offers, "separation") is not None for r in own)
    assert (costs["s1", "separation"].requests, costs["s1", "separation"].extra_fills) == (len(own), extra)


def test_counts_and_winners_follow_the_stages(spark):
    offers = [(f"k{i:03}", f"c{i}", "a", "d.com", f"IAB{i % 3}", float(200 - i), i % 2, 300, 250) for i in range(130)]
    requests = [(1, "u", "s", 300, 250, 100.5, ["IAB0"], [], ["c1"], []), (2, "u", "s", 300, 250, 0.0, None, None, [], ["IAB0", "IAB1", "IAB2"])]
    packed = offer_bits.pack_offers(spark.createDataFrame(offers, OFFERS))
    rows = {r.log_id: r for r in offer_bits.decide(spark.createDataFrame(requests, CONTEXTS), packed, True, 42).collect()}
    left = [o for o in offers if o[4] != "IAB0"]
    served = [o for o in left if o[6] > 0 and o[1] != "c1"]
    paid = [o for o in served if o[5] >= 100.5]
    assert rows[1].survivors == [130, len(left), len(served), len(paid)] and rows[1].winner_creative_id == paid[0][0]
    assert rows[2].survivors == [130, 130, 0, 0] and rows[2].winner_creative_id is None


def test_a_request_is_priced_and_searched_once(spark):
    packed = offer_bits.pack_offers(spark.createDataFrame([("k", "c", "a", "d.com", "IAB1", 2.0, 1, 300, 250)], OFFERS))
    asked = spark.createDataFrame([(1, "u", "s", 300, 250, 1.0, [], [], [], [])], CONTEXTS)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter (size(" not in plan(RP.rule_cost_by_site(offer_bits.prices_without_rules(asked, packed)))
    assert plan(offer_bits.stage_sets(asked, packed, True).select("stage_3")).count(str(1 << 29)) == 1



WINDOWS = "user_id string, campaign_id string, category string, count long, window_end_ms long"


def limits_by_hand(t, windows, caps, mode):
    """Visible windows up to ``t``, replayed."""
    seen = sorted((end, c, cat, n) for _, c, cat, n, end in windows if end + 2000 <= t)
    counters = {}
    for end, campaign, _, n in seen:
        count, last = counters.get(campaign, (0, end))
        counters[campaign] = (n if end - last > 86_400_000 else count + n, end)
    capped = {c for c, (n, last) in counters.items() if n >= caps[c] > 0 and t - (last + 2000) <= 86_400_000}
    since = (t if mode == "sliding" else max((end for end, *_ in seen), default=0)) - 3_600_000
    return capped, {cat for end, _, cat, _ in seen if end > since}


def test_feed_replaces_rows_batch_by_batch(spark):
    feed = [
        (1, "advertisers.csv", 1, "id,name,domain"), (1, "advertisers.csv", 2, "a2,Two,one.com"), (1, "advertisers.csv", 3, "a1,One,new.com"),
        (1, "advertisers.csv", 4, "a3,Three,one.com"), (2, "advertisers.csv", 1, "id,name,domain"), (2, "advertisers.csv", 2, "a4,Four,new.com"),
        (2, "advertisers.csv", 3, "a3,Three,three.com"), (2, "advertisers.csv", 4, "a5,Five,one.com"),
        (2, "campaigns.csv", 1, "id,advertiser_id,category,bid_price,frequency_cap,active"),
        (2, "campaigns.csv", 2, "c1,a1,IAB1,3.00,2,true"), (2, "campaigns.csv", 3, "c1,a1,IAB1,4.00,2,true"), (2, "campaigns.csv", 4, "c1,a1,IAB1,x,2,true"),
    ]
    feed = spark.createDataFrame(feed, "batch_id int, file_name string, line_no int, line string")
    advertisers = spark.createDataFrame([("a1", "One", "one.com")], "id string, name string, domain string")
    campaigns = spark.createDataFrame([("c1", "a1", "IAB1", 1.0, 2, True)], "id string, advertiser_id string, category string, bid_price double, frequency_cap int, active boolean")
    campaigns = campaigns.withColumn("bid_price", F.col("bid_price").cast("decimal(10,4)"))
    creatives = spark.createDataFrame([("k1", "c1", 300, 250, "")], "id string, campaign_id string, width int, height int, markup string")
    tables, quarantine = feed_versions(feed, advertisers, campaigns, creatives)
    held = {(r.id, r.domain, r.from_batch, r.until_batch) for r in tables["advertisers"].collect()}
    # a2 wants one.com while a1 has it; a1 moves on, so a3 gets it, and gives it up to a5.
    assert held == {
        ("a1", "one.com", STORED, 1), ("a1", "new.com", 1, None), ("a3", "one.com", 1, 2), ("a3", "three.com", 2, None), ("a5", "one.com", 2, None),
    }
    assert {(r.batch_id, r.line_no, r.reason) for r in quarantine.collect()} == {
        (1, 2, "duplicate_domain"), (2, 2, "duplicate_domain"), (2, 4, "bad_value"),
    }
    bids = J.INV.offers_by_batch(tables, [STORED, 1, 2]).select("inventory_version", "bid_price", "advertiser_domain").collect()
    assert set(map(tuple, bids)) == {(STORED, 1.0, "one.com"), (1, 1.0, "new.com"), (2, 4.0, "new.com")}


def test_auctions_without_a_feed_equal_those_on_the_stored_inventory(spark, sf001, monkeypatch):
    read = J.read_table
    monkeypatch.setattr(J, "read_table", lambda s, d, name: read(s, d, name).limit(0) if name == "inventory_feed" else read(s, d, name))
    changed = J.auctions_under_inventory_changes(spark, sf001)
    assert changed.where("batch_id is not null").isEmpty()
    assert set(changed.drop("batch_id").collect()) == set(state_jobs.state_as_of_auction(spark, sf001).collect())


def test_nightly_cycle_keeps_delete_and_load_and_can_repeat(spark, sf001):
    first = set(J.nightly_cycle(spark, sf001).collect())
    _, campaigns, _ = inventory_jobs.stored_inventory(spark)
    ids = {r.id for r in campaigns.collect()}
    landed = {r.id: r.active for r in spark.read.parquet(f"{sf001}/campaigns.parquet").collect()}
    loaded = ids - set(landed)
    fed = {r.id for r in inventory_jobs.inventory_seed_load(spark, sf001).where("status = 'inserted' and file_name = 'campaigns.csv'").collect()}
    assert loaded and loaded <= fed and {i for i, active in landed.items() if active} <= ids
    assert first and set(J.nightly_cycle(spark, sf001).collect()) == first
