import pytest
from pyspark.sql import functions as F

from adflow.plans import inventory_jobs
from adflow.sources.versions import published
from adflow.operators import inventory as INV
from adflow.sources import inventory_feed as FEED
from adflow.sources.tables import read_table


def _brute_force_feed(feed_rows, adv, camp, cre):
    """Sequential application of a feed, line by line."""
    stored = {"advertisers.csv": set(adv["id"]), "campaigns.csv": set(camp["id"]), "creatives.csv": set(cre["id"])}
    domains = set(adv["domain"])
    typed = {"bid_price": "dec", "frequency_cap": "int", "width": "int", "height": "int"}
    import re

    out = {}
    headers = {}
    for r in sorted(feed_rows, key=lambda r: (r["batch_id"], r["file_name"], r["line_no"])):
        if re.fullmatch(r"\s*", r["line"]):
            continue
        cells = r["line"].split(",")
        key = (r["batch_id"], r["file_name"])
        if r["line_no"] == 1:
            headers[key] = cells
            continue
        head = headers.get(key)
        status = None
        if head is None or len(cells) != len(head):
            status = "rejected"
        else:
            for name, v in zip(head, cells):
                kind = typed.get(name)
                if kind == "int" and not re.fullmatch(r"[+-]?[0-9]+", v):
                    status = "rejected"
                if kind == "dec" and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
                    status = "rejected"
        if status is None:
            if cells[0] in stored[r["file_name"]]:
                status = "skipped"
            elif r["file_name"] == "advertisers.csv" and cells[head.index("domain")] in domains:
                status = "rejected"
            else:
                status = "inserted"
                stored[r["file_name"]].add(cells[0])
                if r["file_name"] == "advertisers.csv":
                    domains.add(cells[head.index("domain")])
        out[(r["batch_id"], r["file_name"], r["line_no"])] = status
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_matches_sequential_application(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    feed = read_table(spark, d, "inventory_feed")
    adv, camp, cre = (read_table(spark, d, t) for t in ("advertisers", "campaigns", "creatives"))
    status, inserted, _ = FEED.apply_feed(feed, adv, camp, cre)
    got = {(r.batch_id, r.file_name, r.line_no): r.status for r in status.collect()}
    expected = _brute_force_feed(
        [r.asDict() for r in feed.collect()],
        adv.toPandas(), camp.toPandas(), cre.toPandas(),
    )
    assert got == expected
    n_ins = sum(1 for v in expected.values() if v == "inserted")
    assert sum(df.count() for df in inserted.values()) == n_ins


def test_snapshot_fails_for_active_campaign_without_advertiser(spark):
    adv = spark.createDataFrame([("a1", "A", "a.com")], "id string, name string, domain string")
    camps = spark.createDataFrame(
        [("c1", "a1", "IAB1", 1.0, 3, True), ("c2", "zz", "IAB1", 1.0, 3, False)],
        "id string, advertiser_id string, category string, bid_price double, frequency_cap int, active boolean",
    )
    cre = spark.createDataFrame([("k1", "c1", 300, 250, "<a/>")], "id string, campaign_id string, width int, height int, markup string")
    snap = INV.inventory_snapshot(adv, camps, cre).collect()
    assert [(r.campaign_id, len(r.creatives)) for r in snap] == [("c1", 1)]
    bad = camps.withColumn("active", F.lit(True))
    with pytest.raises(Exception):
        INV.inventory_snapshot(adv, bad, cre).collect()


def test_cascade_delete_keeps_orphans(spark):
    camps = spark.createDataFrame([("c1",), ("c2",)], "id string")
    cre = spark.createDataFrame([("k1", "c1"), ("k2", "c2"), ("k3", "zz")], "id string, campaign_id string")
    kc, kcr = INV.cascade_delete(camps, cre, spark.createDataFrame([("c1",)], "id string"))
    assert [r.id for r in kc.collect()] == ["c2"]
    assert sorted(r.id for r in kcr.collect()) == ["k2", "k3"]


def test_advertiser_line_with_an_inserted_id_is_skipped_whatever_its_domain(spark):
    lines = ["id,name,domain", "x1,X,new.com", "x1,X,stored.com", "x2,Y,stored.com", "x3,Z,new.com", "x4,V,other.com", "x3,Z,third.com", "x3,Z,other.com"]
    feed = spark.createDataFrame(
        [(k, 1, "advertisers.csv", k, line) for k, line in enumerate(lines, 1)],
        "feed_line_id long, batch_id int, file_name string, line_no int, line string",
    )
    adv = spark.createDataFrame([("a1", "A", "stored.com")], "id string, name string, domain string")
    camps = spark.createDataFrame([], "id string")
    status, _, _ = FEED.apply_feed(feed, adv, camps, camps)
    got = {r.line_no: r.status for r in status.collect()}
    assert got == {2: "inserted", 3: "skipped", 4: "rejected", 5: "rejected", 6: "inserted", 7: "inserted", 8: "skipped"}


def test_stored_inventory_is_replaced_as_a_whole(spark, sf001):
    left = {(r.table_name, r.id) for r in inventory_jobs.cascade_delete_campaigns(spark, sf001).collect()}
    campaigns, creatives = published(spark, "inventory", ["campaigns", "creatives"])
    assert {("campaigns", r.id) for r in campaigns.collect()} | {("creatives", r.id) for r in creatives.collect()} == left
    inventory_jobs.inventory_seed_load(spark, sf001)
    (again,) = published(spark, "inventory", ["campaigns"])
    assert again.count() > campaigns.count()
    assert published(spark, "nothing_yet", ["campaigns"]) is None
