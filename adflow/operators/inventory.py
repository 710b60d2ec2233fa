"""Inventory preparation: the active campaigns, the nested snapshot the auction reads, and
checks and maintenance of the three inventory tables.

The inventory is a dimension of bounded size (advertisers, campaigns, creatives); joins against
it are broadcast after a row-count check, and fall back to shuffled joins beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.config import MAX_BROADCAST_ROWS
from adflow.session import checked_broadcast

CREATIVE_STRUCT = "array<struct<id:string,width:int,height:int,markup:string>>"


def active_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns eligible for auctions: ``active`` is true. Nothing else is filtered."""
    return campaigns.filter(F.col("active")).select("id", "category", "bid_price")


def campaign_advertisers(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Active campaigns with their advertiser's domain.

    An active campaign whose advertiser is missing fails the job rather than being dropped.
    """
    adv = advertisers.select(
        F.col("id").alias("_adv_id"), F.col("domain").alias("advertiser_domain"), F.lit(True).alias("_adv_found")
    )
    adv = checked_broadcast(adv, MAX_BROADCAST_ROWS)
    joined = campaigns.filter(F.col("active")).join(adv, F.col("advertiser_id") == F.col("_adv_id"), "left")
    return joined.select(
        F.col("id").alias("campaign_id"),
        "advertiser_id",
        F.when(
            F.col("_adv_found").isNull(),
            F.raise_error(F.concat(F.lit("active campaign without advertiser: "), F.col("id"))),
        )
        .otherwise(F.col("advertiser_domain"))
        .alias("advertiser_domain"),
        "category",
        F.col("bid_price").cast("double").alias("bid_price"),
        "frequency_cap",
    )


def inventory_snapshot(advertisers: DataFrame, campaigns: DataFrame, creatives: DataFrame) -> DataFrame:
    """Active campaigns with advertiser domain and their creatives nested, sorted by id.

    A campaign with no creative keeps an empty list; creatives of unknown or inactive campaigns
    appear nowhere.
    """
    camps = campaign_advertisers(campaigns, advertisers)
    nested = creatives.groupBy(F.col("campaign_id").alias("_cid")).agg(
        F.sort_array(F.collect_list(F.struct("id", "width", "height", "markup"))).alias("creatives")
    )
    out = camps.join(nested, camps.campaign_id == nested._cid, "left")
    return out.select(
        "campaign_id",
        "advertiser_id",
        "advertiser_domain",
        "category",
        "bid_price",
        "frequency_cap",
        F.coalesce(F.col("creatives"), F.array().cast(CREATIVE_STRUCT)).alias("creatives"),
    )


def flat_offers(snapshot: DataFrame, with_markup: bool = False) -> DataFrame:
    """One row per (active campaign, creative) of the snapshot: what a request can be offered."""
    cols = [
        "campaign_id",
        "advertiser_id",
        "advertiser_domain",
        "category",
        "bid_price",
        "frequency_cap",
        F.col("cr.id").alias("creative_id"),
        F.col("cr.width").alias("width"),
        F.col("cr.height").alias("height"),
    ]
    if with_markup:
        cols.append(F.col("cr.markup").alias("markup"))
    return snapshot.select("*", F.explode("creatives").alias("cr")).select(*cols)


def campaign_lookup(df: DataFrame, snapshot: DataFrame, campaign_col: str = "campaign_id") -> DataFrame:
    """Attach snapshot campaign attributes to any table with a campaign id.

    Columns added: in_snapshot, advertiser_id, advertiser_domain, campaign_category, bid_price,
    frequency_cap (null when the campaign is not in the snapshot).
    """
    attrs = snapshot.select(
        F.col("campaign_id").alias("_lk_id"),
        F.lit(True).alias("in_snapshot"),
        "advertiser_id",
        "advertiser_domain",
        F.col("category").alias("campaign_category"),
        "bid_price",
        "frequency_cap",
    )
    attrs = checked_broadcast(attrs, MAX_BROADCAST_ROWS)
    out = df.join(attrs, F.col(campaign_col) == F.col("_lk_id"), "left").drop("_lk_id")
    return out.withColumn("in_snapshot", F.coalesce(F.col("in_snapshot"), F.lit(False)))


def inventory_integrity(advertisers: DataFrame, campaigns: DataFrame, creatives: DataFrame) -> DataFrame:
    """Rows breaking declared keys, uniqueness, not-null rules and references.

    One row per (table_name, column_name, problem, value) with the number of rows involved.
    Problems: 'duplicate_key', 'duplicate_domain', 'null' (value null), 'missing_reference'.
    """
    tables = {"advertisers": advertisers, "campaigns": campaigns, "creatives": creatives}
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy(F.col("id").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter((F.col("rows") > 1) & F.col("value").isNotNull())
            .select(
                F.lit(name).alias("table_name"),
                F.lit("id").alias("column_name"),
                F.lit("duplicate_key").alias("problem"),
                "value",
                "rows",
            )
        )
        nulls = df.select(
            [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            nulls.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, rows)")
            .filter(F.col("rows") > 0)
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.lit("null").alias("problem"),
                F.lit(None).cast("string").alias("value"),
                "rows",
            )
        )
    parts.append(
        advertisers.filter(F.col("domain").isNotNull())
        .groupBy(F.col("domain").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit("advertisers").alias("table_name"),
            F.lit("domain").alias("column_name"),
            F.lit("duplicate_domain").alias("problem"),
            "value",
            "rows",
        )
    )
    refs = [
        (campaigns, "campaigns", "advertiser_id", advertisers),
        (creatives, "creatives", "campaign_id", campaigns),
    ]
    for child, cname, fk, parent in refs:
        keys = parent.select(F.col("id").alias("_pk")).distinct()
        parts.append(
            child.filter(F.col(fk).isNotNull())
            .join(keys, F.col(fk) == F.col("_pk"), "left_anti")
            .groupBy(F.col(fk).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(cname).alias("table_name"),
                F.lit(fk).alias("column_name"),
                F.lit("missing_reference").alias("problem"),
                "value",
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offers_by_batch(tables: dict[str, DataFrame], batches: list[int]) -> DataFrame:
    """What competes under each of ``batches``: offers with ``inventory_version``, the batch.

    tables: advertisers, campaigns and creatives with the batches that their rows hold for (see
    ``feed_versions``). An offer holds where its creative, its active campaign and its advertiser all
    do; campaigns without a known advertiser have none.
    """
    def held(name: str, **columns: str) -> DataFrame:
        until = F.coalesce("until_batch", F.lit(max(batches) + 1))
        columns = [F.col(c).alias(alias) for alias, c in columns.items()]
        return tables[name].select(*columns, F.struct(F.col("from_batch").alias("start"), until.alias("stop")).alias(f"_{name}"))

    campaigns = tables["campaigns"].where("active").withColumn("bid", F.col("bid_price").cast("double"))
    tables = tables | {"campaigns": campaigns}
    offers = (
        held("campaigns", campaign_id="id", advertiser_id="advertiser_id", category="category", bid_price="bid", frequency_cap="frequency_cap")
        .join(held("advertisers", advertiser_id="id", advertiser_domain="domain"), "advertiser_id")
        .join(held("creatives", creative_id="id", campaign_id="campaign_id", width="width", height="height"), "campaign_id")
    )
    ranges = ["_campaigns", "_advertisers", "_creatives"]
    holds = lambda b: (b >= F.greatest(*(F.col(r)["start"] for r in ranges))) & (b < F.least(*(F.col(r)["stop"] for r in ranges)))
    every = F.filter(F.array(*map(F.lit, batches)), holds)
    return offers.withColumn("inventory_version", F.explode(every)).drop(*ranges)


def cascade_delete(campaigns: DataFrame, creatives: DataFrame, deleted_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the campaigns in ``deleted_ids`` (column ``id``) and every creative they own.

    Creatives that already point at no campaign are kept. Returns (campaigns, creatives).
    """
    ids = deleted_ids.select(F.col("id").alias("_del")).distinct()
    kept_campaigns = campaigns.join(ids, campaigns.id == ids._del, "left_anti")
    kept_creatives = creatives.join(ids, creatives.campaign_id == ids._del, "left_anti")
    return kept_campaigns, kept_creatives


def snapshot_stats(campaigns: DataFrame, loaded_at_ms: int, now_ms: int) -> DataFrame:
    """Inventory gauges: active campaign count and snapshot age in whole seconds (never < 0)."""
    age = max(now_ms // 1000 - loaded_at_ms // 1000, 0)
    return campaigns.agg(F.count_if(F.col("active")).alias("active_campaigns")).select(
        F.col("active_campaigns").cast("bigint"), F.lit(age).cast("bigint").alias("age_seconds")
    )
