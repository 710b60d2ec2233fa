"""Inventory jobs: eligibility, the auction snapshot, checks, maintenance and feeds."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.operators import inventory as INV
from adflow.operators import state as S
from adflow.plans.common import inventory_tables, snapshot
from adflow.session import new_path, write_table
from adflow.sources import inventory_db as DB
from adflow.sources import inventory_feed as FEED
from adflow.sources.tables import read_table
from adflow.sources.versions import publish, published

# Defaults of the snapshot gauges: loaded at the start of the logged days, read at their end.
SNAPSHOT_LOADED_AT_MS = 1_772_409_600_000
SNAPSHOT_NOW_MS = 1_772_582_400_000


def active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.active_campaigns(read_table(spark, data_dir, "campaigns"))


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The auction inventory; fails if an active campaign lacks its advertiser. Writes the
    snapshot with its load time."""
    snap = snapshot(spark, data_dir)
    loaded = write_table(
        snap.withColumn("loaded_at_ms", F.lit(int(time.time() * 1000)).cast("bigint")), new_path(spark, "inventory_snapshot")
    )
    return loaded.drop("loaded_at_ms")


def campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = S.impression_records(read_table(spark, data_dir, "impression_log"))
    out = INV.campaign_lookup(recs.select("ingest_seq", "campaign_id"), snapshot(spark, data_dir))
    return out.select(
        "ingest_seq", "campaign_id", "in_snapshot", "advertiser_id", "advertiser_domain",
        "campaign_category", "bid_price", "frequency_cap",
    )


def inventory_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.inventory_integrity(*inventory_tables(spark, data_dir))


INVENTORY = ("advertisers", "campaigns", "creatives")


def stored_inventory(spark: SparkSession) -> tuple[DataFrame, ...] | None:
    """Advertisers, campaigns and creatives as the last inventory job left them, for the next one to
    start from; None if nothing was stored yet."""
    found = published(spark, "inventory", list(INVENTORY))
    return found and tuple(found)


def delete_inactive(spark: SparkSession, inventory: tuple[DataFrame, ...]) -> dict[str, DataFrame]:
    """Store the inventory without its inactive campaigns and their creatives."""
    advertisers, campaigns, creatives = inventory
    gone = campaigns.filter(~F.col("active")).select("id")
    campaigns, creatives = INV.cascade_delete(campaigns, creatives, gone)
    return publish(spark, "inventory", dict(zip(INVENTORY, (advertisers, campaigns, creatives), strict=True)))


def load_feed(spark: SparkSession, inventory: tuple[DataFrame, ...], feed: DataFrame) -> dict[str, DataFrame]:
    """Store the inventory with the rows that the feed inserts, the quarantine of rejected lines
    (``feed_quarantine``) and every line's status (``feed_status``)."""
    status, inserted, quarantine = FEED.apply_feed(feed, *inventory)
    tables = {name: stored.unionByName(inserted[name]) for name, stored in zip(INVENTORY, inventory, strict=True)}
    return publish(spark, "inventory", tables | {"feed_quarantine": quarantine, "feed_status": status})


def cascade_delete_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive campaigns and their creatives from the landed inventory; returns the remaining
    (table_name, id) rows."""
    stored = delete_inactive(spark, inventory_tables(spark, data_dir))
    return stored["campaigns"].select(F.lit("campaigns").alias("table_name"), "id").unionByName(
        stored["creatives"].select(F.lit("creatives").alias("table_name"), "id")
    )


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.snapshot_stats(read_table(spark, data_dir, "campaigns"), SNAPSHOT_LOADED_AT_MS, SNAPSHOT_NOW_MS)


def inventory_db_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns with advertiser domains as the database scan returns them; the landed tables
    stand in for the database (``inventory_db.inventory_from_jdbc`` reads a live one)."""
    advertisers, campaigns, _ = inventory_tables(spark, data_dir)
    return DB.campaigns_with_domains(
        campaigns.select(*DB.CAMPAIGN_COLUMNS), advertisers.select(*DB.ADVERTISER_COLUMNS)
    )


def inventory_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CSV feed to the landed inventory; returns every line's status."""
    return load_feed(spark, inventory_tables(spark, data_dir), read_table(spark, data_dir, "inventory_feed"))["feed_status"]
