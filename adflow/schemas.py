"""Declared schemas of requests, events and state. Nothing is inferred."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from adflow.config import OUTCOMES

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


BANNER = T.StructType([_f("w", I), _f("h", I), _f("pos", I)])
IMP = T.StructType(
    [
        _f("id", S),
        _f("banner", BANNER),
        _f("bidfloor", D),
        _f("bidfloorcur", S),
        _f("tagid", S),
        _f("secure", I),
    ]
)
SITE = T.StructType([_f("id", S), _f("domain", S), _f("cat", T.ArrayType(S)), _f("page", S)])
GEO = T.StructType([_f("country", S), _f("region", S), _f("city", S)])
DEVICE = T.StructType(
    [_f("ua", S), _f("ip", S), _f("devicetype", I), _f("os", S), _f("geo", GEO)]
)
USER = T.StructType([_f("id", S), _f("buyeruid", S), _f("yob", I), _f("gender", S)])

# OpenRTB 2.6 banner bid request as the server decodes it; unknown keys are ignored.
BID_REQUEST = T.StructType(
    [
        _f("id", S),
        _f("imp", T.ArrayType(IMP)),
        _f("site", SITE),
        _f("device", DEVICE),
        _f("user", USER),
        _f("tmax", I),
        _f("cur", T.ArrayType(S)),
        _f("bcat", T.ArrayType(S)),
        _f("badv", T.ArrayType(S)),
        _f("bapp", T.ArrayType(S)),
    ]
)

IMPRESSION_EVENT = T.StructType(
    [
        _f("user_id", S, False),
        _f("campaign_id", S, False),
        _f("creative_id", S, False),
        _f("category", S, False),
        _f("price", D, False),
        _f("ts_millis", L, False),
    ]
)

AUCTION_RESULT_EVENT = T.StructType(
    [
        _f("request_id", S, False),
        _f("user_id", S, False),
        _f("imp_id", S, False),
        _f("ts_millis", L, False),
        _f("outcome", S, False),
        _f("winner_campaign_id", S),
        _f("winner_price", D),
        _f("candidates_initial", I, False),
        _f("candidates_after_blocking", I, False),
        _f("candidates_after_freq_compsep", I, False),
        _f("candidates_after_floor", I, False),
    ]
)

IMPRESSION_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "ImpressionEvent",
        "namespace": "adflow.events",
        "fields": [
            {"name": "user_id", "type": "string"},
            {"name": "campaign_id", "type": "string"},
            {"name": "creative_id", "type": "string"},
            {"name": "category", "type": "string"},
            {"name": "price", "type": "double"},
            {"name": "ts_millis", "type": "long"},
        ],
    }
)

AUCTION_RESULT_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "AuctionResultEvent",
        "namespace": "adflow.events",
        "fields": [
            {"name": "request_id", "type": "string"},
            {"name": "user_id", "type": "string"},
            {"name": "imp_id", "type": "string"},
            {"name": "ts_millis", "type": "long"},
            {"name": "outcome", "type": {"type": "enum", "name": "Outcome", "symbols": OUTCOMES}},
            {"name": "winner_campaign_id", "type": ["null", "string"], "default": None},
            {"name": "winner_price", "type": ["null", "double"], "default": None},
            {"name": "candidates_initial", "type": "int"},
            {"name": "candidates_after_blocking", "type": "int"},
            {"name": "candidates_after_freq_compsep", "type": "int"},
            {"name": "candidates_after_floor", "type": "int"},
        ],
    }
)

# Columns of one decided request, shared by the batch, stateful and streaming auctions.
DECISION_COLUMNS = [
    "log_id",
    "request_id",
    "user_id",
    "ts_millis",
    "outcome",
    "nbr",
    "winner_campaign_id",
    "winner_creative_id",
    "winner_price",
    "candidates_initial",
    "candidates_after_blocking",
    "candidates_after_freq_compsep",
    "candidates_after_floor",
]

IMPRESSION_LOG_EVENT_COLUMNS = [f.name for f in IMPRESSION_EVENT.fields]
AUCTION_EVENT_COLUMNS = [f.name for f in AUCTION_RESULT_EVENT.fields]
