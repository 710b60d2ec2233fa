"""Auctions decided on bit sets of offers, without a row for each candidate.

The offers of a banner size are numbered in order of bid, highest first. Each category, advertiser
domain and campaign is a set of these numbers: words of 63 bits. A request joins the one row of its
size. Blocking takes the sets of its block lists away, caps and separation those of its user's
capped campaigns and recent categories, and the floor what comes after the last bid that reaches it.
Survivors are counted by counting bits, and the first bit left is the highest bid.

The packed offers are a small stored table, so the planner knows their size in bytes. It broadcasts
them up to ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles by banner size and splits
the common sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.session import new_path, write_table

#: What a winner shows of its offer.
OFFER_COLUMNS = [
    "creative_id", "campaign_id", "advertiser_id", "advertiser_domain", "category", "bid_price", "frequency_cap",
]
#: Bits of a word: without the sign, arithmetic on words cannot overflow.
WORD = 63
#: Optional column of offers and requests: which state of the inventory they belong to.
VERSION = "inventory_version"
#: Optional columns of requests: the offers of their size that lasting caps and recent categories leave.
UNCAPPED, UNSEPARATED = "uncapped_offers", "unseparated_offers"
#: Steps of the search for the last bid that reaches a floor: enough for a billion offers.
_STEPS = [1 << k for k in reversed(range(30))]


def join_keys(df: DataFrame) -> list[str]:
    """What a request and its packed offers have in common."""
    return [c for c in (VERSION, "banner_w", "banner_h") if c in df.columns]


def pack_offers(offers: DataFrame) -> DataFrame:
    """One stored row for each banner size.

    offers: one row for each creative that competes, with ``OFFER_COLUMNS``, ``width`` and
    ``height``. With a column ``inventory_version`` each version is packed on its own, and a request
    meets the offers of its version. A null category or domain can't be blocked; a null cap counts
    as 0.
    """
    offers = offers.withColumnsRenamed({"width": "banner_w", "height": "banner_h"})
    size = join_keys(offers)
    by_bid = Window.partitionBy(*size).orderBy(F.desc("bid_price"), "creative_id", "campaign_id")
    numbered = offers.withColumn("place", F.row_number().over(by_bid) - 1)
    word, bit = F.floor(F.col("place") / WORD).cast("int"), F.expr(f"shiftleft(1L, place % {WORD})")
    capless = F.when(F.coalesce("frequency_cap", F.lit(0)) <= 0, F.lit(""))
    sets = F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), name.alias("name"))
        for kind, name in {
            "all": F.lit(""), "capless": capless, "category": F.col("category"), "domain": F.col("advertiser_domain"),
            "campaign": F.col("campaign_id"),
        }.items()
    )))
    words = numbered.select(*size, word.alias("word"), bit.alias("bit"), sets).where("name is not null")
    words = words.groupBy(*size, "kind", "name", "word").agg(F.bit_or("bit").alias("bits"))
    found = words.groupBy(*size, "kind", "name").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    named = F.collect_list(F.struct("kind", "name", "words"))
    offer = F.struct("place", *OFFER_COLUMNS)
    places = numbered.groupBy(*size).agg(F.sort_array(F.collect_list(offer)).alias("offers"))
    count = F.sequence(F.lit(0), F.floor((F.size("offers") - 1) / WORD).cast("int"))

    def dense(words: Column) -> Column:
        return F.transform(F.col("count"), lambda i: F.coalesce(F.try_element_at(words, i), F.lit(0).cast("long")))

    def of(kind: str) -> Column:
        return F.filter("sets", lambda s: s["kind"] == kind)

    def by_name(kind: str) -> Column:
        return F.map_from_entries(F.transform(of(kind), lambda s: F.struct(s["name"], dense(s["words"])))).alias(kind)

    def one(kind: str) -> Column:
        none = F.create_map().cast("map<int,bigint>")
        return dense(F.coalesce(F.get(of(kind), 0)["words"], none)).alias(kind)

    cap = F.transform("offers", lambda o: F.struct(o["campaign_id"], o["frequency_cap"]))
    packed = (
        found.groupBy(*size).agg(named.alias("sets")).join(places, size).withColumn("count", count)
        .select(
            *size, one("all"), one("capless"), by_name("category"), by_name("domain"), by_name("campaign"),
            F.map_from_entries(F.array_distinct(cap)).alias("caps"),
            F.col("offers.bid_price").alias("bids"), F.col("offers.creative_id").alias("creatives"), "offers",
        )
    )
    return write_table(packed.coalesce(1), new_path(offers.sparkSession, "packed_offers"))


def members(bits: Column) -> Column:
    """The number of offers in a set, 0 for none."""
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda n, word: n + F.bit_count(word)), F.lit(0))


def without(bits: Column, others: Column) -> Column:
    return F.zip_with(bits, others, lambda a, b: a.bitwiseAND(F.bitwise_not(b)))


def without_named(bits: Column, sets: Column, names: Column) -> Column:
    """``bits`` without the offers of all ``names``; unknown names take nothing away."""
    names = F.coalesce(names, F.array().cast("array<string>"))
    return F.aggregate(names, bits, lambda left, name: F.coalesce(without(left, F.try_element_at(sets, name)), left))


def in_both(bits: Column, others: Column) -> Column:
    return F.zip_with(bits, others, lambda a, b: a.bitwiseAND(b))


def left_of_sizes(packed: DataFrame, campaigns: Column, categories: Column) -> tuple[DataFrame, Column]:
    """One row with the sets of every size, and what ``campaigns`` and ``categories`` leave of each once
    that row is joined: the ``join_keys``, ``UNCAPPED`` and ``UNSEPARATED``."""
    keys = join_keys(packed)
    sizes = packed.agg(F.collect_list(F.struct(*keys, "all", "campaign", "category")).alias("sizes"))

    def left(size: Column) -> Column:
        uncapped = without_named(size["all"], size["campaign"], campaigns)
        unseparated = without_named(size["all"], size["category"], categories)
        return F.struct(*(size[k].alias(k) for k in keys), uncapped.alias(UNCAPPED), unseparated.alias(UNSEPARATED))

    return sizes, F.transform("sizes", left)


def left_by(contexts: DataFrame, name: str, bits: str) -> Column:
    """The set ``bits`` without what the requests' column ``name`` leaves out, if they have it."""
    if name not in contexts.columns:
        return F.col(bits)
    return F.when(F.col(name).isNull(), F.col(bits)).otherwise(in_both(F.col(bits), F.col(name)))


def lowest_bit(word: Column) -> Column:
    return F.bit_count(word.bitwiseAND(-word) - 1)


def first_place(bits: Column) -> Column:
    """The lowest number in a set, null if it is empty."""
    return F.array_min(F.transform(bits, lambda word, i: F.when(word != 0, i * WORD + lowest_bit(word))))


def reaching(bids: Column, least: Column) -> Column:
    """How many of the descending ``bids`` are at least ``least``."""
    steps = F.array(*map(F.lit, _STEPS))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(bids, n + step - 1) >= least, n + step).otherwise(n))


def first_offers(bits: Column, n: Column) -> Column:
    """What ``bits`` holds of the first ``n`` numbers."""
    ones = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), n - i * WORD) - 1
    return F.transform(
        bits, lambda word, i: F.when(n >= (i + 1) * WORD, word).when(n <= i * WORD, 0).otherwise(word.bitwiseAND(ones(i)))
    )


def has_place(bits: Column, place: Column) -> Column:
    word = F.get(bits, F.floor(place / WORD).cast("int"))
    return F.call_function("shiftrightunsigned", word, place % WORD).bitwiseAND(F.lit(1).cast("long")) == 1


def capped_campaigns(contexts: DataFrame) -> Column:
    """Campaigns that have reached their cap with the request's user: the column of that name, or
    those of ``freq_counts`` whose count is at the offers' cap."""
    if "capped_campaigns" in contexts.columns:
        return F.col("capped_campaigns")
    reached = lambda c: F.try_element_at("freq_counts", c) >= F.try_element_at("caps", c)
    return F.filter(F.map_keys("freq_counts"), reached)


def stage_sets(contexts: DataFrame, packed: DataFrame, with_state: bool) -> DataFrame:
    """Join requests to the offers of their size, and add what each stage leaves of them: ``stage_0``
    (all of the size) to ``stage_3`` (after the floor). They are null without an offer of the size.

    contexts: banner_w, banner_h, bidfloor, bcat and badv, and ``with_state`` also recent_categories
    and capped_campaigns or freq_counts. ``UNCAPPED`` and ``UNSEPARATED`` hold on top of these.
    """
    joined = contexts.join(packed, join_keys(packed), "left")
    kept = without_named(without_named(F.col("all"), F.col("category"), F.col("bcat")), F.col("domain"), F.col("badv"))
    sets = joined.withColumn("stage_0", F.col("all")).withColumn("stage_1", kept)
    served = F.col("stage_1")
    if with_state:
        sets = sets.withColumn("_uncapped", left_by(contexts, UNCAPPED, "stage_1"))
        served = left_by(contexts, UNSEPARATED, "_uncapped")
    served = without(served, F.col("capless"))
    if with_state:
        served = without_named(served, F.col("campaign"), capped_campaigns(contexts))
        served = without_named(served, F.col("category"), F.col("recent_categories"))
    # A column of its own: inside ``first_offers`` the search would run again for every word.
    paying = F.when(F.col("bidfloor") > 0, reaching(F.col("bids"), F.col("bidfloor")))
    paid = F.when(F.col("_paying").isNull(), F.col("stage_2")).otherwise(first_offers(F.col("stage_2"), F.col("_paying")))
    sets = sets.withColumn("stage_2", served).withColumn("_paying", paying).withColumn("stage_3", paid)
    return sets.drop("_uncapped", "_paying")


def top_places(sets: DataFrame) -> DataFrame:
    """Add ``top_places``: the numbers of the offers of ``stage_3`` with its highest bid, null if none
    is left."""
    top, end = F.col("_top"), F.col("_end")
    tied = F.filter(F.sequence(top, end - 1), lambda place: has_place(F.col("stage_3"), place))
    found = sets.withColumn("_top", first_place(F.col("stage_3"))).withColumn("_end", reaching(F.col("bids"), F.get("bids", top)))
    return found.withColumn("top_places", tied).drop("_top", "_end")


def offer_places(packed: DataFrame) -> DataFrame:
    """One row for each offer: the ``join_keys``, ``place`` and ``OFFER_COLUMNS``."""
    return packed.select(*join_keys(packed), F.inline("offers"))


def requests_of_offers(sets: DataFrame, packed: DataFrame, names: list[str]) -> DataFrame:
    """For each offer, how many requests have it in each of the sets ``names``.

    sets: the ``join_keys`` and the sets. Equal words are counted together before their bits are
    told apart, so rows depend on the different words and not on the candidates.
    """
    size = join_keys(packed)
    words = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("bits")) for n in names))).alias("set")
    words = sets.select(*size, words).select(*size, "set.name", F.posexplode("set.bits").alias("word", "bits"))
    words = words.where("bits <> 0").groupBy(*size, "name", "word", "bits").count()
    bits = F.explode(F.transform(places_of_word("bits"), lambda bit: F.col("word") * WORD + bit)).alias("place")
    found = words.select(*size, bits, *(F.when(F.col("name") == n, F.col("count")).alias(n) for n in names))
    found = found.groupBy(*size, "place").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    return found.join(offer_places(packed), [*size, "place"])


def places_of_word(word: str) -> Column:
    one = F.lit(1).cast("long")
    each = F.sequence(F.lit(0), F.lit(WORD - 1))
    return F.filter(each, lambda bit: F.call_function("shiftrightunsigned", F.col(word), bit).bitwiseAND(one) == 1)


def tie_hash(seed: int, key: Column, creative_id: Column) -> Column:
    """Seeded 28-bit hash of (request key, creative) that orders tied offers.

    It is the first seven hex digits of md5('{seed}|{key}|{creative_id}'): stable across task
    retries and repartitioning, and reproducible outside Spark.
    """
    text = F.concat_ws("|", F.lit(str(seed)), key.cast("string"), creative_id)
    return F.conv(F.substring(F.md5(text), 1, 7), 16, 10).cast("bigint")


def winning_place(seed: int, key: str) -> Column:
    """One of ``top_places``: among several the one with the highest ``tie_hash``, which is computed for
    these alone."""
    tied = F.col("top_places")

    def hashed(place: Column) -> Column:
        return F.struct(tie_hash(seed, F.col(key), F.get("creatives", place)).alias("hash"), place.alias("place"))

    return F.when(F.size(tied) == 1, F.get(tied, 0)).otherwise(F.array_max(F.transform(tied, hashed))["place"])


def decide(contexts: DataFrame, packed: DataFrame, with_state: bool, seed: int, key: str = "log_id") -> DataFrame:
    """Decide every request: its columns without lists, ``survivors`` (counts after size matching and
    after each stage) and the winner's offer columns prefixed ``winner_``, null if none is left."""
    sets = stage_sets(contexts, packed, with_state)
    same = [f.name for f in contexts.schema if not isinstance(f.dataType, (T.ArrayType, T.MapType))]
    survivors = F.array(*(members(F.col(f"stage_{k}")) for k in range(4))).alias("survivors")
    tops = top_places(sets.select(*same, survivors, "stage_3", "bids", "creatives"))
    won = tops.select(*same, "survivors", winning_place(seed, key).alias("place"))
    keys = [*join_keys(packed), "place"]
    winners = offer_places(packed).select(*keys, *(F.col(c).alias(f"winner_{c}") for c in OFFER_COLUMNS))
    return won.join(winners, keys, "left").drop("place")


def prices_without_rules(contexts: DataFrame, packed: DataFrame) -> DataFrame:
    """The requests' own columns without lists, ``price`` (the winning bid, null if no offer is left)
    and ``without``: for each rule its name and the winning bid with that rule alone switched off."""
    joined = contexts.join(packed, join_keys(packed), "left")
    every = F.col("all")
    keeps = {
        "category_block": without_named(every, F.col("category"), F.col("bcat")),
        "advertiser_block": without_named(every, F.col("domain"), F.col("badv")),
        "frequency_cap": without_named(
            without(left_by(contexts, UNCAPPED, "all"), F.col("capless")), F.col("campaign"), capped_campaigns(contexts)
        ),
        "separation": without_named(left_by(contexts, UNSEPARATED, "all"), F.col("category"), F.col("recent_categories")),
    }

    def best(off: str) -> Column:
        left = reduce(in_both, [F.col(rule) for rule in keeps if rule != off])
        return F.get("bids", first_place(left))

    same = [f.name for f in contexts.schema if not isinstance(f.dataType, (T.ArrayType, T.MapType))]
    kept = joined.select(*same, "bids", *(keep.alias(f"_{rule}") for rule, keep in keeps.items()))
    kept = kept.withColumnsRenamed({f"_{rule}": rule for rule in keeps})
    top = kept.select(*same, best("floor").alias("top"), *(best(rule).alias(rule) for rule in keeps))
    # The highest bid left clears the floor if any does.
    cleared = lambda bid: F.when(~(F.coalesce("bidfloor", F.lit(0.0)) > 0) | (bid >= F.col("bidfloor")), bid)
    off = [F.struct(F.lit(rule).alias("rule"), cleared(F.col(rule)).alias("price")) for rule in keeps]
    off.append(F.struct(F.lit("floor").alias("rule"), F.col("top").alias("price")))
    return top.select(*same, cleared(F.col("top")).alias("price"), F.array(*off).alias("without"))
