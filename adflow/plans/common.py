"""Loading and preparing the inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adflow.operators.inventory import flat_offers, inventory_snapshot
from adflow.sources.bid_requests import flat_requests
from adflow.sources.tables import read_table


def inventory_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(advertisers, campaigns, creatives) as stored."""
    return (
        read_table(spark, data_dir, "advertisers"),
        read_table(spark, data_dir, "campaigns"),
        read_table(spark, data_dir, "creatives"),
    )


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_snapshot(*inventory_tables(spark, data_dir))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_offers(snapshot(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid log parsed, validated and de-duplicated to one row per log_id."""
    return flat_requests(read_table(spark, data_dir, "bid_log"))
