from adflow.operators import requests as R
from adflow.plans import auctions
from adflow.sources import bid_requests as BR
from adflow.sources.tables import read_table

# Request bodies made up for the test, one per rejection rule plus valid ones.
BODIES = [
    (1, '{"id":"a","imp":[{"id":"1","banner":{"w":300,"h":250}}],"user":{"id":"u1"},"ext":{"x":1}}'),
    (2, '{"id":"b","imp":[{"id":"1","banner":{"w":300,"h":250'),
    (3, None),
    (4, '[{"id":"c"}]'),
    (5, '{"imp":[{"id":"1","banner":{"w":1,"h":1}}]}'),
    (6, '{"id":"d","imp":[]}'),
    (7, '{"id":"e","imp":[{"id":"1","banner":{"w":300}}]}'),
    (8, '{"id":"f","imp":[{"id":"1","banner":{"w":300,"h":250}}],"site":{"domain":"x"}}'),
    (9, '{"id":"g","imp":[{"id":"1","banner":{"w":728,"h":90},"bidfloor":1.5,"bidfloorcur":"EUR"},{"id":"2","banner":{"w":1,"h":1}}],"user":{"buyeruid":"b9"}}'),
    (10, '{"id":"h","imp":[{"id":"1","banner":{"w":300,"h":250}}],"user":{"id":""}}'),
    (1, '{"id":"a","imp":[{"id":"1","banner":{"w":300,"h":250}}],"user":{"id":"u1"},"ext":{"x":1}}'),
]


def _log(spark):
    return spark.createDataFrame([(i, 1000 + i, b) for i, b in BODIES], "log_id long, received_ms long, body string")


def test_reasons_and_defaults(spark):
    out = {r.log_id: r for r in BR.ingest_summary(BR.flat_requests(_log(spark))).collect()}
    assert len(out) == 10
    reasons = {k: v.reason for k, v in out.items()}
    assert reasons == {
        1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: "missing_id", 6: "empty_imp",
        7: "imp_missing_field", 8: "site_missing_id", 9: None, 10: None,
    }
    assert (out[9].imp_count, out[9].banner_w, out[9].bidfloor, out[9].bidfloorcur) == (2, 728, 1.5, "EUR")
    assert (out[1].bidfloor, out[1].bidfloorcur) == (0.0, "USD")
    assert out[2].imp_count is None


def test_resolved_users(spark):
    users = {r.log_id: (r.user_id, r.source) for r in R.resolve_user(BR.flat_requests(_log(spark))).collect()}
    assert users[1] == ("u1", "user_id")
    assert users[9] == ("b9", "buyeruid")
    assert users[10] == ("", "user_id")


def test_single_parse_ingest_matches_summary(spark, odd):
    a = auctions.bid_request_ingest(spark, odd)
    b = BR.ingest_summary(BR.flat_requests(read_table(spark, odd, "bid_log")))
    ra = sorted(map(tuple, a.select(*b.columns).collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


def test_text_after_the_object_is_malformed(spark):
    valid = '{"id":"a","imp":[{"id":"1","banner":{"w":300,"h":250}}]}'
    # Damaged on purpose: each body is a whole request with something behind it.
    bodies = [valid, valid + " \n", valid + " trailing", valid + "}", valid + valid, valid + "," + valid]
    log = spark.createDataFrame(list(enumerate(bodies)), "log_id long, body string")
    reasons = {r.log_id: r.reason for r in BR.parse_bid_log(log).collect()}
    assert reasons == {0: None, 1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed"}
