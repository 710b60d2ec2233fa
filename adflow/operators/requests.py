"""Request-level views of the parsed bid log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.functions.columns import slot_size


def valid_requests(flat: DataFrame) -> DataFrame:
    return flat.filter(F.col("valid"))


#: What auctions and the reports on them read of a request. Each column is a grouping key of every
#: candidate row, so the list is kept short.
AUCTION_COLUMNS = [
    "log_id", "request_id", "user_id", "imp_id", "ts_millis", "site_id", "banner_w", "banner_h", "bidfloor", "bcat", "badv",
]


def auction_requests(flat: DataFrame) -> DataFrame:
    return valid_requests(flat).select(*AUCTION_COLUMNS)


def resolve_user(flat: DataFrame) -> DataFrame:
    """Frequency identity of each valid request and which field it came from."""
    return valid_requests(flat).select("log_id", "user_id", F.col("user_source").alias("source"))


def auction_context(flat: DataFrame) -> DataFrame:
    """Each valid request flattened to its first imp's slot, its floor and its block lists."""
    return valid_requests(flat).select(
        "log_id",
        "request_id",
        "user_id",
        "imp_id",
        "banner_w",
        "banner_h",
        slot_size("banner_w", "banner_h").alias("slot_size"),
        "bidfloor",
        "bcat",
        "badv",
        "ts_millis",
    )
