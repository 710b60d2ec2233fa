"""Bid-request log ingestion: parse, validate, fill defaults and quarantine rejects.

A request log line holds ``log_id``, ``received_ms`` and the request ``body`` as sent. A line
delivered twice is the same row, so every output keeps one row per ``log_id``. Parsing and
projection happen before the de-duplication so that only the small parsed columns cross the
shuffle, never the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.functions.columns import resolved_user, user_source
from adflow.schemas import BID_REQUEST

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(BID_REQUEST.fields + [T.StructField(_CORRUPT, T.StringType())])

# The fields the auction and its reports read; parsing only these skips building the rest.
_AUCTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "imp",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("banner", T.StructType([T.StructField("w", T.IntegerType()), T.StructField("h", T.IntegerType())])),
                        T.StructField("bidfloor", T.DoubleType()),
                        T.StructField("bidfloorcur", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("site", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType()), T.StructField("buyeruid", T.StringType())])),
        T.StructField("bcat", T.ArrayType(T.StringType())),
        T.StructField("badv", T.ArrayType(T.StringType())),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Rejection reasons, in the order they are tested.
REASONS = ["malformed", "missing_id", "empty_imp", "imp_missing_field", "site_missing_id"]


def _reason(body, req) -> "F.Column":
    imp = req["imp"]
    white = F.lit(" \t\n\v\f\r")
    # As the only element of an array, the body must be one whole value with nothing after it.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))), F.lit(0)) == 1
    malformed = (
        body.isNull()
        | ~F.startswith(F.ltrim(body, white), F.lit("{"))
        | ~F.endswith(F.rtrim(body, white), F.lit("}"))
        | ~alone
        | (req[_CORRUPT].isNotNull() & F.try_parse_json(body).isNull())
    )
    imp_missing = F.exists(
        imp,
        lambda i: i.isNull()
        | i["id"].isNull()
        | i["banner"].isNull()
        | i["banner"]["w"].isNull()
        | i["banner"]["h"].isNull(),
    )
    return (
        F.when(malformed, F.lit("malformed"))
        .when(req["id"].isNull(), F.lit("missing_id"))
        .when(imp.isNull() | (F.size(imp) == 0), F.lit("empty_imp"))
        .when(imp_missing, F.lit("imp_missing_field"))
        .when(req["site"].isNotNull() & req["site"]["id"].isNull(), F.lit("site_missing_id"))
    )


def parse_bid_log(bid_log: DataFrame, body_col: str = "body", schema: T.StructType = _PARSE_SCHEMA) -> DataFrame:
    """Add ``req`` (the decoded request, unknown keys ignored; null when malformed) and
    ``reason`` (null if the request is valid)."""
    body = F.col(body_col)
    parsed = F.from_json(body, schema, {"columnNameOfCorruptRecord": _CORRUPT})
    df = bid_log.withColumn("_req", parsed).withColumn("reason", _reason(body, F.col("_req")))
    return df.withColumn(
        "req", F.when(F.col("reason").isNull() | (F.col("reason") != "malformed"), F.col("_req"))
    ).drop("_req")


def flat_requests(bid_log: DataFrame) -> DataFrame:
    """One row per ``log_id`` with the request fields the auction and its reports use.

    Columns: log_id, received_ms, ts_millis, request_id, valid, reason, imp_count, imp_id,
    banner_w, banner_h, bidfloor, bidfloorcur, raw_user_id, buyeruid, user_id (resolved),
    user_source, site_id, bcat, badv.
    """
    df = parse_bid_log(bid_log, schema=_AUCTION_SCHEMA)
    req = F.col("req")
    first = F.get(req["imp"], 0)
    empty = F.array().cast("array<string>")
    flat = df.select(
        "log_id",
        "received_ms",
        F.col("received_ms").alias("ts_millis"),
        req["id"].alias("request_id"),
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.when(req.isNotNull(), F.coalesce(F.size(req["imp"]), F.lit(0))).alias("imp_count"),
        first["id"].alias("imp_id"),
        first["banner"]["w"].alias("banner_w"),
        first["banner"]["h"].alias("banner_h"),
        F.when(req.isNotNull(), F.coalesce(first["bidfloor"], F.lit(0.0))).alias("bidfloor"),
        F.when(req.isNotNull(), F.coalesce(first["bidfloorcur"], F.lit("USD"))).alias("bidfloorcur"),
        req["user"]["id"].alias("raw_user_id"),
        req["user"]["buyeruid"].alias("buyeruid"),
        F.when(req["site"].isNull(), F.lit("")).otherwise(req["site"]["id"]).alias("site_id"),
        F.coalesce(req["bcat"], empty).alias("bcat"),
        F.coalesce(req["badv"], empty).alias("badv"),
    )
    flat = flat.withColumn("user_id", resolved_user("raw_user_id", "buyeruid")).withColumn(
        "user_source", user_source("raw_user_id", "buyeruid")
    )
    return one_per_log_id(flat)


def dealt_by_request(df: DataFrame) -> DataFrame:
    """Deal requests evenly, into ``spark.sql.shuffle.partitions`` partitions exactly: deciding a
    request takes far longer than its few bytes suggest, so the partitions must follow the cluster's
    cores and not the size of the data."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "log_id")


def one_per_log_id(df: DataFrame) -> DataFrame:
    """Keep one row per log_id (repeated deliveries are identical rows)."""
    return dealt_by_request(df).dropDuplicates(["log_id"])


def ingest_summary(flat: DataFrame) -> DataFrame:
    """Per log line: validity, rejection reason and the first imp's slot and floor."""
    return flat.select(
        "log_id",
        "received_ms",
        "request_id",
        "valid",
        "reason",
        F.col("imp_count").cast("int"),
        "banner_w",
        "banner_h",
        "bidfloor",
        "bidfloorcur",
        F.col("raw_user_id").alias("user_id"),
        "buyeruid",
    )


def rejected_lines(parsed: DataFrame, body_col: str = "body") -> DataFrame:
    """Quarantine rows: the raw line and why it was rejected."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .select("log_id", "received_ms", "reason", F.col(body_col).alias("body"))
        .dropDuplicates(["log_id"])
    )


def ingest_rows(bid_log: DataFrame) -> DataFrame:
    """Every log line once: validity, reason, the request in the nested schema with defaults
    filled (null when malformed) and the raw body of rejected lines only.

    Written partitioned by ``valid``, this one table is both the valid-request table and the
    quarantine, from a single parse and a single de-duplication.
    """
    parsed = parse_bid_log(bid_log)
    req = F.col("req")
    empty = F.array().cast("array<string>")
    ok = F.col("reason").isNull() | (F.col("reason") != "malformed")
    imps = F.transform(
        req["imp"],
        lambda i: i.withField("bidfloor", F.coalesce(i["bidfloor"], F.lit(0.0)))
        .withField("bidfloorcur", F.coalesce(i["bidfloorcur"], F.lit("USD")))
        .withField("secure", F.coalesce(i["secure"], F.lit(0))),
    )
    rows = parsed.select(
        "log_id",
        "received_ms",
        F.col("reason").isNull().alias("valid"),
        "reason",
        req["id"].alias("id"),
        imps.alias("imp"),
        req["site"].alias("site"),
        req["device"].alias("device"),
        req["user"].alias("user"),
        req["tmax"].alias("tmax"),
        F.when(ok, F.coalesce(req["cur"], F.array(F.lit("USD")))).alias("cur"),
        F.when(ok, F.coalesce(req["bcat"], empty)).alias("bcat"),
        F.when(ok, F.coalesce(req["badv"], empty)).alias("badv"),
        F.when(ok, F.coalesce(req["bapp"], empty)).alias("bapp"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
    return one_per_log_id(rows)


def summary_of_ingest_rows(rows: DataFrame) -> DataFrame:
    """The per-line validity summary read from ``ingest_rows``."""
    parsed = F.col("reason").isNull() | (F.col("reason") != "malformed")
    first = F.get(F.col("imp"), 0)
    return rows.select(
        "log_id",
        "received_ms",
        F.col("id").alias("request_id"),
        F.col("valid").cast("boolean").alias("valid"),
        "reason",
        F.when(parsed, F.coalesce(F.size("imp"), F.lit(0))).cast("int").alias("imp_count"),
        first["banner"]["w"].alias("banner_w"),
        first["banner"]["h"].alias("banner_h"),
        F.when(parsed, F.coalesce(first["bidfloor"], F.lit(0.0))).alias("bidfloor"),
        F.when(parsed, F.coalesce(first["bidfloorcur"], F.lit("USD"))).alias("bidfloorcur"),
        F.col("user")["id"].alias("user_id"),
        F.col("user")["buyeruid"].alias("buyeruid"),
    )
