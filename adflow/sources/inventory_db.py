"""Reading the inventory from its relational database over JDBC with fixed column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column lists read from each inventory table.
CAMPAIGN_COLUMNS = ["id", "advertiser_id", "category", "bid_price", "frequency_cap", "active"]
CREATIVE_COLUMNS = ["id", "campaign_id", "width", "height", "markup"]
ADVERTISER_COLUMNS = ["id", "domain"]


def jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str], properties: dict | None = None) -> DataFrame:
    """One table through a JDBC connection, selecting only ``columns``."""
    query = f"SELECT {', '.join(columns)} FROM {table}"
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def campaigns_with_domains(campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Every campaign, active or not, with its advertiser's domain (null if none) and the bid
    as a double; nothing trimmed or re-cased."""
    adv = advertisers.select(F.col("id").alias("_aid"), F.col("domain").alias("advertiser_domain"))
    j = campaigns.select(*CAMPAIGN_COLUMNS).join(adv, F.col("advertiser_id") == F.col("_aid"), "left")
    return j.select(
        "id", "advertiser_id", "advertiser_domain", "category",
        F.col("bid_price").cast("double").alias("bid_price"), "frequency_cap", "active",
    )


def inventory_from_jdbc(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Campaigns with advertiser domains read from the inventory database."""
    camps = jdbc_table(spark, url, "campaigns", CAMPAIGN_COLUMNS, properties)
    advs = jdbc_table(spark, url, "advertisers", ADVERTISER_COLUMNS, properties)
    return campaigns_with_domains(camps, advs)
