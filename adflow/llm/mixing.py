"""Mixing sources to target weights in blocks of equal size.

1. Each source's share of the mix follows its weight, up to a limit of repeats.
2. Blocks of equal token count are awarded to sources by the highest quotients target / (2k + 1),
   k being the blocks a source has already (Sainte-Laguë). Shard after shard takes the next
   awards, which gives whole numbers of blocks for each source and shard.
3. A source's documents, shuffled by a seeded hash and laid end to end, are one stream that starts
   again when it ends. Its shards take their blocks from the stream one after the other.

Only a source's first and last document in a shard can be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adflow.llm.ordering import seeded_fraction, sum_before
from adflow.session import new_path, write_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """Add ``target``: how much of each source the mix takes.

    sources: ``source`` and ``source_size``. Sources in code point order, null last, get the
    weights in turn and share ``share`` times all sizes by weight. No target exceeds ``repeats``
    times its source's size; the rest of the sources share what is left over, by weight.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    # Sources fill up in the order of cap / weight. The level is what a unit of weight gets when
    # all before a source are full; it is highest at the first source that doesn't fill up.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) * F.lit(share) - full) / F.sum("weight").over(onward)
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def shard_quotas(targets: DataFrame, shards: int, block: int) -> DataFrame:
    """Add ``bounds``: where each shard begins and ends in a source's stream, in tokens.

    After each shard, the blocks awarded so far are the Sainte-Laguë seats of a house of that
    many. All but a few of them are certain from a source's exact share: the number of sources
    bounds how far all seats together can be from it. Only the quotients near the share compete.
    """
    total = targets.agg(F.sum("target").alias("all_targets"), F.count("*").alias("n"))
    part = F.col("target") / F.greatest("all_targets", F.lit(1e-9))
    house = F.floor(F.round(F.col("all_targets") / block) * F.col("shard") / shards)
    near = F.ceil(F.col("n") * part) + 1
    contests = (
        targets.crossJoin(F.broadcast(total))  # one row
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("house", house)
        .withColumn("near", near)
        .withColumn("certain", F.greatest(F.lit(0), F.round(part * F.col("house")).cast("long") - F.col("near")))
        .withColumn("open", F.col("house") - F.sum("certain").over(Window.partitionBy("shard")))
    )
    seats = contests.withColumn("seat", F.explode(F.expr("sequence(certain, certain + 2 * near + 1)")))
    highest = Window.partitionBy("shard").orderBy(
        (F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source"), F.col("seat")
    )
    won = (
        seats.withColumn("won", (F.row_number().over(highest) <= F.col("open")).cast("long"))
        .groupBy("source", "source_size", "target", "shard")
        .agg((F.first("certain") + F.sum("won")).alias("blocks"))
    )
    ends = F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"] * block)
    return won.groupBy("source", "source_size", "target").agg(F.concat(F.array(F.lit(0)), ends).alias("bounds"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    repeats: int = 2,
    shards: int = 8,
    block: int = 16,
    seed: int = 42,
) -> DataFrame:
    """What a mix of all sources takes of each document.

    docs needs ``doc_id``, ``source`` and ``text``; other columns are ignored, whatever their
    names. Returns one row for each document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted, at most ``repeats`` times its
    size) and ``spans``: for each shard and pass that takes words of it, from which word to which.
    Null and empty texts have no words and are never taken. Rows with no source are one source.
    Repeated rows count each. The same input gives the same mix.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    thin = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(text).alias("size"), F.crc32(text).alias("crc")
    )
    thin = thin.withColumn("stratum", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    thin = thin.withColumn("shuffled", seeded_fraction(seed, F.col("doc_id"), F.col("crc")))
    thin = write_table(thin, new_path(spark, "mix_input"))

    sources = thin.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = shard_quotas(source_targets(sources, weights, share, repeats), shards, block)
    quotas = quotas.withColumn("stratum", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    quotas = write_table(quotas, new_path(spark, "mix_quotas"))

    laid = sum_before(thin, ["stratum"], "shuffled", ["doc_id", "crc", "size"], F.col("size"), "start")
    spans = F.expr(f"""
        filter(flatten(transform(sequence(0, {repeats - 1}), pass -> transform(sequence(0, {shards - 1}), shard ->
            named_struct('shard', shard, 'pass', pass,
                'from', greatest(0, bounds[shard] - pass * source_size - start),
                'to', least(size, bounds[shard + 1] - pass * source_size - start))))), x -> x.from < x.to)
    """)
    return laid.join(quotas, "stratum").select(
        "doc_id", "size", "source_size", "target", spans.alias("spans")
    ).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["to"] - x["from"]).alias("taken"),
        "spans",
    )
