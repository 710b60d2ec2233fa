"""Reporting jobs: funnels, fill rates, delivery, spend, skew and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.operators import auction as A
from adflow.operators import reports as RP
from adflow.operators import requests as R
from adflow.operators import state as S
from adflow.plans.auctions import decisions
from adflow.operators.inventory import flat_offers, inventory_snapshot
from adflow.plans.common import inventory_tables, offers, requests
from adflow.plans.state_jobs import as_of_contexts, as_of_decisions
from adflow.session import new_path, write_table
from adflow.sources.inventory_feed import apply_feed
from adflow.sources.tables import read_table


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests filled, not filled and rejected at ingestion, with the fill rate."""
    parsed = write_table(requests(spark, data_dir), new_path(spark, "parsed_requests"))
    decided = A.run_auction(R.auction_requests(parsed), offers(spark, data_dir))
    return RP.outcome_summary(decided, parsed.where("not valid")).select("day", "requests", "filled", "no_fill", "error", "fill_rate")


def stage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.stage_survival(read_table(spark, data_dir, "auction_events"))


def fill_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.fill_rate_hourly(read_table(spark, data_dir, "auction_events"))


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_impressions(read_table(spark, data_dir, "impression_log"))


def campaign_delivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.campaign_delivery_daily(_impressions(spark, data_dir)).select(
        "day", "campaign_id", "impressions", "users", "spend"
    )


def advertiser_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.advertiser_spend_daily(
        _impressions(spark, data_dir),
        read_table(spark, data_dir, "campaigns"),
        read_table(spark, data_dir, "advertisers"),
    )


def win_price_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decisions(spark, data_dir).withColumn("slot_size", F.concat_ws("x", "banner_w", "banner_h"))
    return RP.win_price_by_size(d)


def floor_loss_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.floor_loss_by_site(decisions(spark, data_dir))


def block_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = R.valid_requests(requests(spark, data_dir))
    c = A.candidates(ctx, offers(spark, data_dir), keep=["log_id", "bcat", "badv"])
    c = c.withColumn("reason", A.block_reason(F.col("category"), F.col("advertiser_domain")))
    return RP.block_loss_by_category(c).select(
        "category", "candidates", "by_category", "by_advertiser", "blocked", "blocked_share"
    )


def top_users_by_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.top_users_by_impressions(_impressions(spark, data_dir), 100)


def impression_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = S.impression_records(read_table(spark, data_dir, "impression_log"))
    return RP.impression_lag_by_minute(recs)


def fail_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.fail_open_rate(read_table(spark, data_dir, "trace_spans"))


def auction_funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of each hour's requests, decided with the frequency state of their own time."""
    return RP.auction_funnel_by_hour(as_of_decisions(spark, data_dir))


def win_impression_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.win_impression_reconciliation(read_table(spark, data_dir, "auction_events"), _impressions(spark, data_dir))


def cap_overdelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = S.impression_window_counts(read_table(spark, data_dir, "impression_log"))
    return S.cap_overdelivery(windows, read_table(spark, data_dir, "campaigns"))


def new_campaign_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the campaigns of the inventory feed would fare in the logged auctions. The stored
    inventory is read only. Campaigns without a known advertiser compete in no auction."""
    stored = inventory_tables(spark, data_dir)
    _, inserted, _ = apply_feed(read_table(spark, data_dir, "inventory_feed"), *stored)
    names = ("advertisers", "campaigns", "creatives")
    advertisers, campaigns, creatives = (t.unionByName(inserted[n]) for n, t in zip(names, stored, strict=True))
    known = advertisers.select(F.col("id").alias("advertiser_id"), F.lit(True).alias("known")).distinct()
    new = inserted["campaigns"].join(known, "advertiser_id", "left").select(
        F.col("id").alias("campaign_id"), "active", F.col("known").isNotNull().alias("advertiser_known")
    )
    unknown = new.where("not advertiser_known").select(F.col("campaign_id").alias("id"))
    snapshot = inventory_snapshot(advertisers, campaigns.join(unknown, "id", "left_anti"), creatives)
    contexts = R.auction_requests(requests(spark, data_dir))
    packed = A.pack_campaigns(flat_offers(snapshot))
    contexts = as_of_contexts(spark, contexts, read_table(spark, data_dir, "impression_log"), snapshot, packed=packed)
    return A.packed_forecast(contexts, packed, new)
