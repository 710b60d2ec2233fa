"""Set-based auctions.

``run_auction`` decides requests by the standard rules on bit sets of offers (``offer_bits``): no row
stands for a candidate. Rules that a caller supplies, and listings of candidates, need rows: there a
request joins every offer (active creative) of its first imp's banner size. Each rule stage is a
predicate over one candidate row; a candidate's *level* is the number of consecutive stages it
passes. One hash aggregate per request then yields the cumulative funnel counts and the winner: the
highest bid among candidates that passed every stage, ties broken by a seeded hash of (request,
creative). Requests arrive hash-partitioned by ``log_id``, the broadcast join keeps that
partitioning, so the aggregate needs no further shuffle and the fan-out rows never leave their task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adflow.config import MAX_BROADCAST_OFFERS, NBR_AFTER_STAGE, NBR_NO_MATCH, NBR_OTHER, STAGE_NAMES
from adflow.functions.columns import in_list
from adflow.operators import offer_bits
from adflow.operators.offer_bits import OFFER_COLUMNS, tie_hash
from adflow.session import checked_broadcast, new_path, write_table

Rule = Callable[["Candidate"], Column]


class Candidate:
    """Field access on a candidate row, so that rules read ``o["bid_price"]`` and so on."""

    def __getitem__(self, name: str) -> Column:
        return F.col(name)


CANDIDATE = Candidate()


def blocking_rule(o) -> Column:
    """Keep an offer unless its category is in ``bcat`` or its advertiser domain in ``badv``
    (exact, case-sensitive: IAB13 does not block IAB13-1)."""
    return ~in_list("bcat", o["category"]) & ~in_list("badv", o["advertiser_domain"])


def cap_only_rule(o) -> Column:
    """Frequency stage without state: every count is 0, so only a cap of 0 drops."""
    return o["frequency_cap"] > F.lit(0)


def frequency_rule(o) -> Column:
    """Keep an offer if the user's count for its campaign is under the cap and its category is
    not among the user's recent categories. Reads ``freq_counts`` and ``recent_categories``."""
    count = F.coalesce(F.try_element_at(F.col("freq_counts"), o["campaign_id"]), F.lit(0))
    return (count < o["frequency_cap"]) & ~in_list("recent_categories", o["category"])


def floor_rule(o) -> Column:
    """Keep an offer whose bid reaches the first imp's floor; a floor of 0 or below keeps all."""
    floor = F.coalesce(F.col("bidfloor"), F.lit(0.0))
    return (floor <= F.lit(0.0)) | (o["bid_price"] >= floor)


def standard_rules(with_state: bool) -> list[tuple[str, Rule]]:
    """The three filter stages in auction order."""
    freq = frequency_rule if with_state else cap_only_rule
    return [("blocking", blocking_rule), ("freq+compsep", freq), ("floor", floor_rule)]


def stage_name(i: int, names: Sequence[str]) -> str:
    return names[i] if i < len(names) else f"stage-{i}"


def level(rules: Sequence[Rule], o=CANDIDATE) -> Column:
    """Number of consecutive rules the candidate passes (a null verdict fails)."""
    expr = F.lit(len(rules))
    for i in reversed(range(len(rules))):
        expr = F.when(~F.coalesce(rules[i](o), F.lit(False)), F.lit(i)).otherwise(expr)
    return expr


# Bits of the tie hash kept below the bid in the selection key. Bids are decimal(10,4), so the
# bid in ten-thousandths fits in 35 bits and the key in a signed 64-bit integer.
_TIE_BITS = 28


def selection_key(bid: Column, tie: Column) -> Column:
    """One long that orders candidates by bid, then by the tie hash."""
    units = F.round(bid * F.lit(10_000)).cast("bigint")
    return units * F.lit(1 << _TIE_BITS) + tie


def with_offer_index(offers: DataFrame) -> DataFrame:
    """Number the offers 1..n by creative id so a winner can be carried as one integer."""
    from pyspark.sql import Window

    return offers.withColumn(
        "offer_idx", F.row_number().over(Window.orderBy("creative_id", "campaign_id")).cast("int")
    )


def offers_fit(offers: DataFrame) -> bool:
    """Whether the offers are few enough to broadcast (an exact count)."""
    return offers.count() <= MAX_BROADCAST_OFFERS


def candidate_rows(
    contexts: DataFrame, offers: DataFrame, keep_unmatched: bool = True, fits: bool | None = None
) -> DataFrame:
    """Join requests to the offers of their banner size (broadcast, size-checked).

    With ``keep_unmatched`` a request without any offer keeps one row with null offer columns.
    ``fits`` passes an earlier size check of the same offers.
    """
    if fits is None:
        fits = offers_fit(offers)
    b = F.broadcast(offers) if fits else offers
    cond = (contexts.banner_w == b.width) & (contexts.banner_h == b.height)
    return contexts.join(b, cond, "left" if keep_unmatched else "inner").drop("width", "height")


def first_zero(survivors: Column, n: int) -> Column:
    """Position (from 0) of the first zero among ``n`` survivor counts, null if there is none."""
    first = F.lit(None).cast("int")
    for k in reversed(range(n)):
        first = F.when(survivors[k] == 0, F.lit(k)).otherwise(first)
    return first


def decide(
    contexts: DataFrame,
    offers: DataFrame,
    rules: Sequence[tuple[str, Rule]],
    seed: int,
    key: str = "log_id",
) -> DataFrame:
    """Run ``rules`` over each request's candidates and select a winner.

    ``contexts`` has one row per ``key`` with banner_w, banner_h and the request columns the
    rules read. Returns the context columns, without lists and maps, plus ``survivors`` (counts
    after size matching and after each rule, cumulative), ``first_empty`` (index into survivors of
    the first zero, null if the auction filled) and the winner's offer columns prefixed ``winner_``.
    """
    indexed = with_offer_index(offers)
    fits = offers_fit(indexed)
    cand = candidate_rows(contexts, indexed, fits=fits)
    ctx_cols = [c for c in contexts.columns if c != key]
    return decide_candidates(cand, indexed, ctx_cols, rules, seed, key, fits=fits)


def decide_candidates(
    cand: DataFrame,
    indexed_offers: DataFrame,
    ctx_cols: Sequence[str],
    rules: Sequence[tuple[str, Rule]],
    seed: int,
    key: str = "log_id",
    fits: bool | None = None,
) -> DataFrame:
    """Aggregate candidate rows (one per request and offer, or one with null ``offer_idx`` for
    a request without offers) into decisions; see ``decide``."""
    preds = [r for _, r in rules]
    n = len(preds)
    cand = cand.withColumn("_lv", F.when(F.col("offer_idx").isNotNull(), level(preds)))
    key_col = selection_key(F.col("bid_price"), tie_hash(seed, F.col(key), F.col("creative_id")))
    # A request's own columns are the same in all its rows. As grouping keys they leave only numbers
    # to aggregate, which needs no sorting. Lists and maps serve the rules alone and end here.
    nested = {f.name for f in cand.schema if isinstance(f.dataType, (T.ArrayType, T.MapType))}
    same = [c for c in ctx_cols if c not in nested]
    aggs = [F.count("offer_idx").alias("_n0")]
    aggs += [F.count_if(F.col("_lv") >= F.lit(k)).alias(f"_n{k}") for k in range(1, n + 1)]
    aggs.append(F.max_by("offer_idx", F.when(F.col("_lv") == F.lit(n), key_col)).alias("_win"))
    decided = cand.groupBy(key, *same).agg(*aggs)
    survivors = F.array(*[F.col(f"_n{k}").cast("int") for k in range(n + 1)])
    decided = decided.withColumn("survivors", survivors).drop(*[f"_n{k}" for k in range(n + 1)])
    decided = decided.withColumn("first_empty", first_zero(F.col("survivors"), n + 1))
    win = indexed_offers.select(
        [F.col("offer_idx").alias("_win")] + [F.col(c).alias(f"winner_{c}") for c in OFFER_COLUMNS]
    )
    if fits is None:
        fits = offers_fit(indexed_offers)
    win = F.broadcast(win) if fits else win
    return decided.join(win, "_win", "left").drop("_win")


def classify_outcome(first_empty: Column) -> tuple[Column, Column]:
    """Outcome and no-bid code from the first empty stage (0 is size matching)."""
    outcome = (
        F.when(first_empty.isNull(), F.lit("FILLED"))
        .when(first_empty <= 1, F.lit("NO_FILL_BLOCKING"))
        .when(first_empty == 2, F.lit("NO_FILL_FREQ_COMPSEP"))
        .when(first_empty == 3, F.lit("NO_FILL_FLOOR"))
        .otherwise(F.lit("NO_FILL_OTHER"))
    )
    nbr = (
        F.when(first_empty.isNull(), F.lit(None).cast("int"))
        .when(first_empty == 0, F.lit(NBR_NO_MATCH))
        .when(first_empty == 1, F.lit(NBR_AFTER_STAGE[0]))
        .when(first_empty == 2, F.lit(NBR_AFTER_STAGE[1]))
        .when(first_empty == 3, F.lit(NBR_AFTER_STAGE[2]))
        .otherwise(F.lit(NBR_OTHER))
    )
    return outcome, nbr


def with_decision_columns(decided: DataFrame) -> DataFrame:
    """Add outcome, no-bid code, the winner's price and the four funnel counts."""
    outcome, nbr = classify_outcome(F.col("first_empty"))
    s = F.col("survivors")
    return decided.select(
        "*",
        outcome.alias("outcome"),
        nbr.alias("nbr"),
        F.col("winner_bid_price").alias("winner_price"),
        s[0].alias("candidates_initial"),
        s[1].alias("candidates_after_blocking"),
        s[2].alias("candidates_after_freq_compsep"),
        s[3].alias("candidates_after_floor"),
    )


def run_auction(contexts: DataFrame, offers: DataFrame, with_state: bool = False, seed: int = 42) -> DataFrame:
    """Decide every request: size match, blocking, frequency and separation, floor, selection.

    ``contexts`` holds one row per request with log_id, banner_w, banner_h, bidfloor, bcat, badv,
    and, when ``with_state``, recent_categories and capped_campaigns or freq_counts.
    """
    return run_packed_auction(contexts, offer_bits.pack_offers(offers), with_state, seed)


def run_packed_auction(contexts: DataFrame, packed: DataFrame, with_state: bool = False, seed: int = 42) -> DataFrame:
    """``run_auction`` against offers that ``pack_offers`` stored before."""
    decided = offer_bits.decide(contexts, packed, with_state, seed)
    return with_decision_columns(decided.withColumn("first_empty", first_zero(F.col("survivors"), 4)))


def apply_rules(
    contexts: DataFrame,
    offers: DataFrame,
    rules: Sequence[tuple[str, Rule]],
    seed: int = 42,
) -> DataFrame:
    """Run caller-supplied ordered filter rules, then selection.

    One row per request with a survivor count per stage (``stage_counts``: stage name to
    survivors, 'initial' first), the first stage that emptied the list, its outcome and code,
    and the winner. Stages past the third give NO_FILL_OTHER with code 0; a rule without a
    name takes the standard name of its position, or 'stage-N' from position 3 on (selection
    always runs last).
    """
    decided = decide(contexts, offers, rules, seed)
    names = ["initial"] + [name or stage_name(i, STAGE_NAMES[:3]) for i, (name, _) in enumerate(rules)]
    outcome, nbr = classify_outcome(F.col("first_empty"))
    name_arr = F.array(*[F.lit(x) for x in names])
    return decided.select(
        "log_id",
        "request_id",
        "user_id",
        F.map_from_arrays(name_arr, F.col("survivors")).alias("stage_counts"),
        F.element_at(name_arr, F.col("first_empty") + 1).alias("first_empty_stage"),
        outcome.alias("outcome"),
        nbr.alias("nbr"),
        "winner_campaign_id",
        "winner_creative_id",
        F.col("winner_bid_price").alias("winner_price"),
    )


def candidates(contexts: DataFrame, offers: DataFrame, keep: Sequence[str] = ("log_id",)) -> DataFrame:
    """One row per (request, offer of its banner size); requests without a match give none."""
    cand = candidate_rows(contexts.select(*dict.fromkeys([*keep, "banner_w", "banner_h"])), offers, keep_unmatched=False)
    return cand.select(*keep, *OFFER_COLUMNS)


def tied_top_bids(contexts: DataFrame, offers: DataFrame, rules: Sequence[tuple[str, Rule]], seed: int) -> DataFrame:
    """For every filled auction, the candidates that passed every rule with exactly the winning
    bid; the winner is drawn uniformly among them."""
    from pyspark.sql import Window

    n = len(rules)
    cand = candidate_rows(contexts, offers, keep_unmatched=False).withColumn("_lv", level([r for _, r in rules]))
    passed = cand.filter(F.col("_lv") == F.lit(n))
    w = Window.partitionBy("log_id")
    top = passed.withColumn("_top", F.max("bid_price").over(w)).filter(F.col("bid_price") == F.col("_top"))
    return top.withColumn("ties", F.count(F.lit(1)).over(w).cast("int")).select(
        "log_id", "creative_id", "campaign_id", "bid_price", "ties"
    )


def campaign_forecast(contexts: DataFrame, offers: DataFrame, new: DataFrame) -> DataFrame:
    """Per campaign of ``new``, the requests it would enter, survive stage by stage, and top.

    contexts: requests with user state. offers: what competes, the new campaigns' creatives
    included. new: ``campaign_id`` and further columns, which are kept. The creatives of a campaign
    pass the same rules, so one stands for all of a size and a request counts once for it. Tied top
    bids count for each campaign.
    """
    return packed_forecast(contexts, pack_campaigns(offers), new)


def pack_campaigns(offers: DataFrame) -> DataFrame:
    """``pack_offers`` with one creative of each campaign and size."""
    return offer_bits.pack_offers(offers.dropDuplicates(["width", "height", "campaign_id"]))


def packed_forecast(contexts: DataFrame, packed: DataFrame, new: DataFrame) -> DataFrame:
    """``campaign_forecast`` against offers that ``pack_campaigns`` stored before."""
    sets = offer_bits.top_places(offer_bits.stage_sets(contexts, packed, with_state=True))
    stages = ["matched", "after_blocking", "after_freq_compsep", "after_floor"]
    named = [F.col(f"stage_{k}").alias(name) for k, name in enumerate(stages)]
    size = offer_bits.join_keys(packed)
    sets = write_table(sets.select(*size, "user_id", "top_places", *named), new_path(contexts.sparkSession, "offer_sets"))
    asked = new.select("campaign_id").distinct()
    counted = offer_bits.requests_of_offers(sets, packed, stages).groupBy("campaign_id").agg(*(F.sum(s).alias(s) for s in stages))
    tops = sets.select(*size, "user_id", F.explode("top_places").alias("place"))
    tops = tops.join(offer_bits.offer_places(packed), [*size, "place"]).join(asked, "campaign_id").groupBy("campaign_id").agg(
        F.count("*").alias("top_bid"), F.countDistinct("user_id").alias("users")
    )
    found = counted.join(tops, "campaign_id", "left")
    return new.join(found, "campaign_id", "left").na.fill(0, found.columns[1:])


def block_reason(category: Column, domain: Column) -> Column:
    """'category', 'advertiser' or 'both' for a blocked candidate, null if not blocked."""
    by_cat = in_list("bcat", category)
    by_adv = in_list("badv", domain)
    return (
        F.when(by_cat & by_adv, F.lit("both"))
        .when(by_cat, F.lit("category"))
        .when(by_adv, F.lit("advertiser"))
    )


def auction_result_events(decisions: DataFrame) -> DataFrame:
    """One result event per decided request, in the event schema; winner fields null unless filled."""
    return decisions.select(
        "request_id",
        "user_id",
        "imp_id",
        "ts_millis",
        "outcome",
        "winner_campaign_id",
        "winner_price",
        "candidates_initial",
        "candidates_after_blocking",
        "candidates_after_freq_compsep",
        "candidates_after_floor",
    )


def impression_events(decisions: DataFrame) -> DataFrame:
    """One impression event per filled auction: every win counts as an impression."""
    return decisions.filter(F.col("outcome") == "FILLED").select(
        "log_id",
        "user_id",
        F.col("winner_campaign_id").alias("campaign_id"),
        F.col("winner_creative_id").alias("creative_id"),
        F.col("winner_category").alias("category"),
        F.col("winner_price").alias("price"),
        "ts_millis",
    )


def bid_responses(decisions: DataFrame, creatives: DataFrame, seed: int = 42) -> DataFrame:
    """OpenRTB bid response per decision as JSON, nulls, empty lists and defaults omitted.

    A fill has one seat (the winner's advertiser) with one bid; a no-fill has only id and nbr.
    Markup is joined after selection, for winners only.
    """
    from adflow.config import MAX_BROADCAST_ROWS
    from adflow.session import checked_broadcast

    markup = checked_broadcast(
        creatives.select(F.col("id").alias("_mk_id"), F.col("markup").alias("_adm"),
                         F.col("width").alias("_w"), F.col("height").alias("_h")),
        MAX_BROADCAST_ROWS,
    )
    df = decisions.join(markup, decisions.winner_creative_id == markup._mk_id, "left")
    filled = F.col("outcome") == "FILLED"
    bid = F.struct(
        F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("log_id").cast("string"), F.col("winner_creative_id"))).alias("id"),
        F.col("imp_id").alias("impid"),
        F.col("winner_price").alias("price"),
        F.col("winner_creative_id").alias("adid"),
        F.col("winner_campaign_id").alias("cid"),
        F.col("winner_creative_id").alias("crid"),
        F.col("_adm").alias("adm"),
        F.array(F.col("winner_category")).alias("cat"),
        F.col("_w").alias("w"),
        F.col("_h").alias("h"),
    )
    seat = F.struct(F.col("winner_advertiser_id").alias("seat"), F.array(bid).alias("bid"))
    response = F.struct(
        F.col("request_id").alias("id"),
        F.when(filled, F.array(seat)).alias("seatbid"),
        F.when(~filled, F.col("nbr")).alias("nbr"),
    )
    return df.select("log_id", "request_id", filled.alias("filled"), F.to_json(response).alias("json"))
