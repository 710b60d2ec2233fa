"""Auctions on an inventory that changes: feed batches going live, nightly loads, rules switched off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.config import DEFAULT_POLICY
from adflow.operators import auction as A
from adflow.operators import inventory as INV
from adflow.operators import reports as RP
from adflow.operators import requests as R
from adflow.operators import state as S
from adflow.operators.asof import stored_limits, with_limits, with_limits_as_of
from adflow.operators.offer_bits import pack_offers, prices_without_rules
from adflow.plans.common import inventory_tables, offers, requests, snapshot
from adflow.plans.inventory_jobs import delete_inactive, load_feed, stored_inventory
from adflow.plans.state_jobs import AS_OF_COLUMNS, advance_state, as_of_contexts, dumped_state, stored_state
from adflow.session import new_path, write_table
from adflow.sources.bid_requests import dealt_by_request
from adflow.sources.inventory_feed import STORED, feed_versions
from adflow.sources.tables import read_table

# A feed batch goes live every eight hours: batch b this long after 2026-03-02T00:00:00Z.
FEED_START_MS = 1_772_409_600_000
FEED_EVERY_MS = 28_800_000
# 2026-03-03T00:00:00Z, when the nightly cycle runs.
MIDNIGHT_MS = 1_772_496_000_000


def rule_cost_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each auction rule costs each publisher site, in fills and revenue."""
    contexts = R.auction_requests(requests(spark, data_dir))
    packed = pack_offers(offers(spark, data_dir))
    contexts = as_of_contexts(
        spark, contexts, read_table(spark, data_dir, "impression_log"), snapshot(spark, data_dir), packed=packed
    )
    return RP.rule_cost_by_site(prices_without_rules(contexts, packed))


def auctions_under_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide each logged request with the inventory and the user state of its own time, while the
    feed's batches replace inventory rows. The stored inventory is read only; rejected feed lines are
    written to a quarantine table."""
    feed = read_table(spark, data_dir, "inventory_feed")
    tables, quarantine = feed_versions(feed, *inventory_tables(spark, data_dir))
    write_table(quarantine, new_path(spark, "feed_quarantine"))
    # As many numbers as there were loads.
    batches = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    live_ms = lambda batch: F.lit(FEED_START_MS) + F.col(batch) * F.lit(FEED_EVERY_MS)

    campaigns = tables["campaigns"]
    start = F.when(F.col("from_batch") == STORED, F.lit(0)).otherwise(live_ms("from_batch")).alias("valid_from_ms")
    stop = F.coalesce(live_ms("until_batch"), F.lit((1 << 63) - 1)).alias("valid_until_ms")
    caps = campaigns.where("active").select(F.col("id").alias("campaign_id"), "frequency_cap", start, stop)
    windows = S.impression_window_counts(read_table(spark, data_dir, "impression_log"), DEFAULT_POLICY)
    windows = write_table(windows, new_path(spark, "window_counts"))

    live = F.array(*(F.when(F.col("ts_millis") >= FEED_START_MS + b * FEED_EVERY_MS, b) for b in batches), F.lit(STORED))
    contexts = R.auction_requests(requests(spark, data_dir)).withColumn("inventory_version", F.array_max(live))
    packed = pack_offers(INV.offers_by_batch(tables, [STORED, *batches]))
    contexts = dealt_by_request(with_limits_as_of(contexts, windows, caps, DEFAULT_POLICY, packed=packed))
    decided = A.run_packed_auction(contexts, packed, with_state=True, seed=DEFAULT_POLICY.seed)
    batch = F.when(F.col("inventory_version") != STORED, F.col("inventory_version")).cast("int").alias("batch_id")
    return decided.select(*AS_OF_COLUMNS, batch)


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive campaigns, load the feed, carry the frequency state to midnight, then decide the
    next day's requests. Each step starts from what the one before stored."""
    delete_inactive(spark, inventory_tables(spark, data_dir))
    load_feed(spark, stored_inventory(spark), read_table(spark, data_dir, "inventory_feed"))
    advance_state(spark, dumped_state(spark, data_dir), read_table(spark, data_dir, "impression_log"), MIDNIGHT_MS)

    advertisers, campaigns, creatives = stored_inventory(spark)
    known = campaigns.join(advertisers.select(F.col("id").alias("advertiser_id")), "advertiser_id", "left_semi")
    snap = write_table(INV.inventory_snapshot(advertisers, known, creatives), new_path(spark, "inventory_snapshot"))
    counters, history, _ = stored_state(spark)
    limits = stored_limits(counters, history, snap.select("campaign_id", "frequency_cap"))
    contexts = R.auction_requests(requests(spark, data_dir)).where(F.col("ts_millis") >= MIDNIGHT_MS)
    packed = pack_offers(INV.flat_offers(snap))
    contexts = dealt_by_request(with_limits(contexts, limits, packed=packed))
    decided = A.run_packed_auction(contexts, packed, with_state=True, seed=DEFAULT_POLICY.seed)
    return decided.select(*AS_OF_COLUMNS)
