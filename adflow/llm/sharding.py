"""Shards that all have the corpus' mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked. A row's fractional rank is its rank
over its source's row count. In the order of fractional ranks all sources are interleaved in
proportion, so equal cuts of that order hold equal shares of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.llm.ordering import seeded_fraction, sum_before
from adflow.session import new_path, write_table


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 42) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most.

    docs needs ``doc_id``, ``source`` and ``text``; other columns are ignored, whatever their
    names. Returns one row for each document: ``doc_id``, ``size`` (bytes of the text in UTF-8
    plus 1), ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0 on). A null
    text has no bytes; rows with no source form a source of their own. Repeated rows are dealt
    like any others, and it doesn't matter which of two equal rows goes where. With fewer
    documents than shards, some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    thin = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("shuffled", seeded_fraction(seed, F.col("doc_id"), F.col("text_crc32"), F.col("size")))
    thin = write_table(thin, new_path(spark, "shard_input"))
    ties = ["doc_id", "text_crc32", "size"]

    ranked = sum_before(thin, ["stratum"], "shuffled", ties, F.lit(1), "rank")
    counts = thin.groupBy("stratum").agg(F.count("*").alias("rows"))
    fraction = (F.col("rank") + F.col("shuffled")) / F.col("rows")
    placed = ranked.join(counts, "stratum").withColumn("fraction", fraction).drop("rank", "rows")
    placed = write_table(placed, new_path(spark, "shard_order"))

    total = placed.agg(F.count("*").alias("n"))
    return (
        sum_before(placed, [], "fraction", ["stratum", *ties], F.lit(1), "place")
        .crossJoin(F.broadcast(total))  # one row
        .withColumn("shard", F.expr(f"(place * {shards}) div n").cast("int"))
        .withColumn("slot", F.col("place") - F.expr(f"(shard * n + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )
