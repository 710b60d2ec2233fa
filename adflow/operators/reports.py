"""Reports over decisions, result events, impressions and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adflow.config import MAX_BROADCAST_ROWS, OUTCOMES
from adflow.functions.columns import epoch_ms, floor_to, label, utc_day
from adflow.session import checked_broadcast


def nearest_rank(col: str, q: float):
    """Value at position ceil(q * n) of the group's ascending values (exact; the aggregate
    keeps one counter per distinct value)."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{col}`)")


def distinct_results(events: DataFrame) -> DataFrame:
    """Result events counted once per request_id (a redelivery repeats the same event)."""
    return events.dropDuplicates(["request_id"])


def outcome_summary(decisions: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per UTC day of receipt: requests filled, not filled and rejected, and the fill rate."""
    d = decisions.select(utc_day("ts_millis").alias("day"), (F.col("outcome") == "FILLED").alias("f"), F.lit(False).alias("e"))
    r = rejected.select(utc_day("received_ms").alias("day"), F.lit(False).alias("f"), F.lit(True).alias("e"))
    u = d.unionByName(r)
    out = u.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("f").alias("filled"),
        F.count_if(~F.col("f") & ~F.col("e")).alias("no_fill"),
        F.count_if("e").alias("error"),
    )
    return out.withColumn("fill_rate", F.col("filled") / F.col("requests"))


# Stage, the count a result event must have for the auction to have reached it, and the count
# of survivors after it (selection keeps exactly one).
STAGES = [
    ("initial", None, "candidates_initial"),
    ("blocking", "candidates_initial", "candidates_after_blocking"),
    ("freq+compsep", "candidates_after_blocking", "candidates_after_freq_compsep"),
    ("floor", "candidates_after_freq_compsep", "candidates_after_floor"),
    ("selection", "candidates_after_floor", None),
]


def stage_totals(events: DataFrame, *by: str) -> DataFrame:
    """Per group and stage, in one aggregate: auctions that ``reached`` it, the sum of ``survivors``
    after it, the auctions it ``emptied`` and the ``most`` survivors (null if none reached it)."""
    stages = []
    for name, before, after in STAGES:
        reached = F.lit(True) if before is None else F.col(before) > 0
        survivors = F.when(reached, F.lit(1) if after is None else F.col(after))
        stages.append(
            F.struct(
                F.lit(name).alias("stage"),
                F.count_if(reached).alias("reached"),
                F.coalesce(F.sum(survivors), F.lit(0)).cast("bigint").alias("survivors"),
                F.count_if(survivors == 0).alias("emptied"),
                F.max(survivors).cast("int").alias("most"),
            )
        )
    return events.groupBy(*by).agg(F.array(*stages).alias("stages")).select(*by, F.inline("stages"))


def stage_survival(events: DataFrame) -> DataFrame:
    """Per stage: auctions that reached it and the survivors' count, sum, max and mean. Only
    events that reached a stage count toward it."""
    return stage_totals(distinct_results(events)).select(
        "stage",
        "reached",
        F.col("survivors").alias("sum_survivors"),
        F.col("most").alias("max_survivors"),
        F.try_divide("survivors", "reached").alias("mean_survivors"),
    )


def rule_cost_by_site(prices: DataFrame) -> DataFrame:
    """Per site and auction rule: requests, fills that only this rule prevents (``extra_fills``), fills it
    makes cheaper (``raised``: dearer without it) and the spend it costs (prices are per thousand).

    prices: ``site_id``, ``price`` and ``without`` (rule and price without it); null prices aren't fills.
    """
    paid, free = F.col("price"), F.col("off.price")
    # No price list is empty. With a plain explode Spark tests that first, and for it decides every request twice.
    each = prices.select("site_id", "price", F.explode_outer("without").alias("off"))
    return each.groupBy("site_id", F.col("off.rule").alias("rule")).agg(
        F.count("*").alias("requests"),
        F.count_if(paid.isNull() & free.isNotNull()).alias("extra_fills"),
        F.count_if(free > paid).alias("raised"),
        (F.sum(F.coalesce(free, F.lit(0.0)) - F.coalesce(paid, F.lit(0.0))) / 1000).alias("lost_spend"),
    )


def auction_funnel_by_hour(decisions: DataFrame) -> DataFrame:
    """Per hour of receipt and stage: requests that reached it, survivors after it, and how many
    requests it left without any."""
    hourly = decisions.withColumn("hour_start_ms", floor_to("ts_millis", 3_600_000))
    return stage_totals(hourly, "hour_start_ms").select(
        "hour_start_ms", "stage", "reached", "survivors", "emptied",
        F.try_divide("survivors", "reached").alias("mean_survivors"),
    )


def fill_rate_hourly(events: DataFrame) -> DataFrame:
    """Per event-time hour: events by outcome, fill rate and spend (price is per thousand)."""
    ev = distinct_results(events).withColumn("hour_start_ms", floor_to("ts_millis", 3_600_000))
    aggs = [F.count(F.lit(1)).alias("events")] + [
        F.count_if(F.col("outcome") == o).alias(o.lower()) for o in OUTCOMES
    ]
    aggs.append((F.sum(F.when(F.col("outcome") == "FILLED", F.col("winner_price"))) / 1000).alias("spend"))
    out = ev.groupBy("hour_start_ms").agg(*aggs)
    return out.select(
        "hour_start_ms",
        "events",
        "filled",
        "no_fill_blocking",
        "no_fill_freq_compsep",
        "no_fill_floor",
        "no_fill_other",
        (F.col("filled") / F.col("events")).alias("fill_rate"),
        "spend",
    )


def campaign_delivery_daily(impressions: DataFrame) -> DataFrame:
    """Per UTC day and campaign: impressions, distinct users and spend."""
    return (
        impressions.withColumn("day", utc_day("ts_millis"))
        .groupBy("day", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.countDistinct("user_id").alias("users"),
            (F.sum("price") / 1000).alias("spend"),
        )
    )


def advertiser_spend_daily(impressions: DataFrame, campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Per UTC day and advertiser (null for unknown campaigns): impressions, campaigns, spend."""
    camps = checked_broadcast(campaigns.select(F.col("id").alias("_cid"), "advertiser_id"), MAX_BROADCAST_ROWS)
    advs = checked_broadcast(
        advertisers.select(F.col("id").alias("_aid"), F.col("name").alias("advertiser_name")), MAX_BROADCAST_ROWS
    )
    j = impressions.join(camps, impressions.campaign_id == camps._cid, "left")
    out = (
        j.withColumn("day", utc_day("ts_millis"))
        .groupBy("day", "advertiser_id")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.countDistinct("campaign_id").alias("campaigns"),
            (F.sum("price") / 1000).alias("spend"),
        )
    )
    out = out.join(advs, out.advertiser_id == advs._aid, "left")
    return out.select("day", "advertiser_id", "advertiser_name", "impressions", "campaigns", "spend")


def win_price_by_size(decisions: DataFrame) -> DataFrame:
    """Per requested slot size: requests, fills, fill rate, clearing prices and no-match count."""
    filled = F.col("outcome") == "FILLED"
    out = decisions.groupBy("slot_size").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(filled).alias("filled"),
        F.avg(F.when(filled, F.col("winner_price"))).alias("avg_price"),
        F.max(F.when(filled, F.col("winner_price"))).alias("max_price"),
        F.count_if(F.col("nbr") == 200).alias("no_match"),
    )
    return out.select(
        "slot_size", "requests", "filled", (F.col("filled") / F.col("requests")).alias("fill_rate"),
        "avg_price", "max_price", "no_match",
    )


def floor_loss_by_site(decisions: DataFrame) -> DataFrame:
    """Per publisher site: requests, auctions the floor emptied, fills and mean floor."""
    out = decisions.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("nbr") == 203).alias("floor_losses"),
        F.count_if(F.col("outcome") == "FILLED").alias("filled"),
        F.avg(F.coalesce("bidfloor", F.lit(0.0))).alias("avg_floor"),
    )
    return out.select(
        "site_id", "requests", "floor_losses", "filled",
        (F.col("floor_losses") / F.col("requests")).alias("floor_loss_share"), "avg_floor",
    )


def block_loss_by_category(candidates_with_reason: DataFrame) -> DataFrame:
    """Per campaign category: candidates and how many the block lists removed, by reason."""
    r = F.col("reason")
    out = candidates_with_reason.groupBy("category").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(r.isin("category", "both")).alias("by_category"),
        F.count_if(r.isin("advertiser", "both")).alias("by_advertiser"),
        F.count_if(r.isNotNull()).alias("blocked"),
    )
    return out.withColumn("blocked_share", F.col("blocked") / F.col("candidates"))


def top_users_by_impressions(impressions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most impressions (ties by user id), with their share of all.

    Users are counted with a distributed aggregate; only the per-user totals are ranked."""
    per_user = impressions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.countDistinct("campaign_id").alias("campaigns")
    )
    total = impressions.agg(F.count(F.lit(1)).alias("_total"))
    top = per_user.orderBy(F.desc("impressions"), F.asc("user_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("impressions"), F.asc("user_id"))).cast("int")
    )
    one = F.lit(1).alias("_one")
    return ranked.select("*", one).join(F.broadcast(total.select("*", one)), "_one").select(
        "rank", "user_id", "impressions", "campaigns", (F.col("impressions") / F.col("_total")).alias("share")
    )


def impression_lag_by_minute(records: DataFrame) -> DataFrame:
    """Per arrival minute: records, largest lag, lags over 2 s and 4 s, and the nearest-rank
    99th percentile lag."""
    lag = (F.col("ingest_ms") - F.col("ts_millis")).alias("lag_ms")
    df = records.select(floor_to("ingest_ms", 60_000).alias("minute_start_ms"), lag)
    return df.groupBy("minute_start_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > 2000).alias("over_2s"),
        F.count_if(F.col("lag_ms") > 4000).alias("over_4s"),
        nearest_rank("lag_ms", 0.99).cast("bigint").alias("p99_lag_ms"),
    )


def distinct_spans(spans: DataFrame) -> DataFrame:
    """Spans counted once per span_id (a repeated export is an identical row)."""
    return spans.dropDuplicates(["span_id"])


def fail_open_rate(spans: DataFrame) -> DataFrame:
    """Per minute: frequency lookups from the ad server, timeouts, errors and the share that
    made the auction run without state."""
    calls = distinct_spans(spans).filter(
        (F.col("name") == "frequency.EnrichForAuction") & (F.col("service") == "ad-server")
    )
    outcome = label("attributes", "outcome")
    df = calls.select(
        floor_to(epoch_ms("start_time"), 60_000).alias("minute_start_ms"),
        F.coalesce(outcome == "timeout", F.lit(False)).alias("to"),
        ((F.col("status") == "ERROR") & ~F.coalesce(outcome == "timeout", F.lit(False))).alias("err"),
    )
    out = df.groupBy("minute_start_ms").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("to").alias("timeouts"), F.count_if("err").alias("errors")
    )
    return out.withColumn("fail_open_share", (F.col("timeouts") + F.col("errors")) / F.col("calls"))


def win_impression_reconciliation(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per UTC day and campaign: auction wins against logged impressions, and the spend of both.

    Each fill sends one event to either topic, so a difference is lost events. ``impressions`` has
    redeliveries removed already. Results equal in all but their place in the topic count once.
    """
    place = ("ingest_seq", "ingest_ms", "kafka_partition", "kafka_offset")
    wins = events.where("outcome = 'FILLED'").drop(*place).distinct()
    spent = F.col("price") / 1000
    none = F.lit(0)
    both = wins.select(
        utc_day("ts_millis").alias("day"), F.col("winner_campaign_id").alias("campaign_id"),
        F.lit(1).alias("win"), none.alias("shown"), F.col("winner_price").alias("price"),
    ).unionByName(
        impressions.select(
            utc_day("ts_millis").alias("day"), "campaign_id", none.alias("win"), F.lit(1).alias("shown"), "price"
        )
    )
    out = both.groupBy("day", "campaign_id").agg(
        F.sum("win").alias("wins"),
        F.sum("shown").alias("impressions"),
        F.coalesce(F.sum(F.when(F.col("win") == 1, spent)), F.lit(0.0)).alias("win_spend"),
        F.coalesce(F.sum(F.when(F.col("shown") == 1, spent)), F.lit(0.0)).alias("impression_spend"),
    )
    return out.select(
        "day", "campaign_id", "wins", "impressions", (F.col("wins") - F.col("impressions")).alias("difference"),
        "win_spend", "impression_spend",
    )
