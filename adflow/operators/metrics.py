"""Dashboard arithmetic over scraped Prometheus-style samples.

A series is a metric plus its label set. Rates are per-second increases of cumulative series
over a trailing range, treating a decrease as a counter reset; quantiles interpolate inside
cumulative histogram buckets; gauges take the latest sample of each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP_MS = 60_000
RANGE_MS = 60_000


def with_series(samples: DataFrame) -> DataFrame:
    """Add ``series``: metric{k=v,...} with labels sorted by key, and ``lmap`` (label map)."""
    sorted_labels = F.array_sort(F.col("labels"), lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    body = F.array_join(F.transform(sorted_labels, lambda kv: F.concat(kv["key"], F.lit("="), kv["value"])), ",")
    return samples.withColumn("series", F.concat(F.col("metric"), F.lit("{"), body, F.lit("}"))).withColumn(
        "lmap", F.map_from_entries("labels")
    )


def _is_cumulative(metric: F.Column) -> F.Column:
    return metric.endswith("_bucket") | metric.endswith("_count") | metric.endswith("_sum")


def counter_rate(samples: DataFrame, step_ms: int = STEP_MS, range_ms: int = RANGE_MS) -> DataFrame:
    """Per cumulative series and evaluation instant t (multiples of ``step_ms``): the
    per-second increase over (t - range, t], with resets, and no extrapolation.

    Each sample contributes to the instants whose range holds it; increases between
    consecutive samples are computed once per series with ``lag`` and summed per instant.
    Needs at least two samples in the range.
    """
    s = with_series(samples.filter(_is_cumulative(F.col("metric"))).distinct())
    w = Window.partitionBy("series").orderBy("ts_millis")
    s = s.withColumn("_prev_v", F.lag("value").over(w)).withColumn("_prev_ts", F.lag("ts_millis").over(w))
    # Instant t is the smallest multiple of the step at or above the sample; the range
    # (t - range, t] then holds the sample for t = that multiple up to range/step instants on.
    first_t = (F.ceil(F.col("ts_millis") / F.lit(step_ms)) * F.lit(step_ms)).cast("bigint")
    n_inst = max(range_ms // step_ms, 1)
    s = s.withColumn("ts_ms", F.explode(F.sequence(first_t, first_t + F.lit((n_inst - 1) * step_ms), F.lit(step_ms))))
    in_range = F.col("_prev_ts") > F.col("ts_ms") - F.lit(range_ms)
    inc = F.when(F.col("value") >= F.col("_prev_v"), F.col("value") - F.col("_prev_v")).otherwise(F.col("value"))
    agg = s.groupBy("series", "ts_ms").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(in_range, inc)).alias("_inc"),
        F.min("ts_millis").alias("_first"),
        F.max("ts_millis").alias("_last"),
        F.first("metric").alias("metric"),
        F.first("lmap").alias("lmap"),
    )
    agg = agg.filter(F.col("_n") >= 2)
    rate = F.coalesce(F.col("_inc"), F.lit(0.0)) / ((F.col("_last") - F.col("_first")) / F.lit(1000.0))
    return agg.select("series", "ts_ms", rate.alias("rate"), "metric", "lmap")


def histogram_quantile(rates: DataFrame, by: list[str], qs: list[float]) -> DataFrame:
    """Quantiles per (ts_ms, *by) from bucket rates summed across instances; ``by`` names labels."""
    labels = [F.col("lmap")[k].alias(k) for k in by]
    return bucket_quantiles(rates.select("ts_ms", *labels, F.col("lmap")["le"].alias("le"), "rate"), ["ts_ms", *by], qs)


def bucket_quantiles(buckets: DataFrame, by: list[str], qs: list[float]) -> DataFrame:
    """Quantiles per group from cumulative buckets: bound ``le`` and ``rate``, summed per bound.

    total is the '+Inf' sum; rank = q * total; the answer is in the first bucket (by bound)
    whose cumulative rate reaches rank, interpolated linearly from the previous bound (0 for
    the first); in '+Inf' the highest finite bound is returned; null when total is 0.
    """
    summed = buckets.groupBy(*by, "le").agg(F.sum("rate").alias("r"))
    summed = summed.withColumn("bound", F.when(F.col("le") == "+Inf", F.lit(float("inf"))).otherwise(F.col("le").cast("double")))
    grp = summed.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("bound", "r"))).alias("bk"))
    out = grp.select(*by, "bk", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    total = F.try_element_at(F.filter("bk", lambda x: x["bound"] == F.lit(float("inf"))), F.lit(1))["r"]
    out = out.withColumn("_total", total).withColumn("_rank", F.col("q") * F.col("_total"))
    idx = F.array_position(F.transform("bk", lambda x: x["r"] >= F.col("_rank")), True)
    out = out.withColumn("_i", idx)
    this = F.try_element_at("bk", F.col("_i").cast("int"))
    prev = F.when(F.col("_i") > 1, F.try_element_at("bk", (F.col("_i") - 1).cast("int")))
    finite = F.filter("bk", lambda x: x["bound"] != F.lit(float("inf")))
    top_finite = F.try_element_at(finite, F.lit(-1))["bound"]
    prev_bound = F.coalesce(prev["bound"], F.lit(0.0))
    prev_r = F.coalesce(prev["r"], F.lit(0.0))
    interp = prev_bound + (this["bound"] - prev_bound) * F.try_divide(F.col("_rank") - prev_r, this["r"] - prev_r)
    interp = F.coalesce(interp, this["bound"])
    value = (
        F.when(F.col("_total").isNull() | (F.col("_total") == 0), F.lit(None).cast("double"))
        .when(this["bound"] == F.lit(float("inf")), top_finite)
        .otherwise(interp)
    )
    return out.select(*by, "q", value.alias("value"))


def gauge_sum_at_steps(
    samples: DataFrame,
    metric: str,
    where: dict[str, str],
    by: str,
    step_ms: int = STEP_MS,
    lookback_ms: int = 300_000,
) -> DataFrame:
    """Per instant t (multiples of ``step_ms``): each series' latest sample at or before t,
    if no older than ``lookback_ms``, summed by label ``by``."""
    s = with_series(samples.filter(F.col("metric") == metric).distinct())
    for k, v in where.items():
        s = s.filter(F.col("lmap")[k] == v)
    first_t = (F.ceil(F.col("ts_millis") / F.lit(step_ms)) * F.lit(step_ms)).cast("bigint")
    last_t = (F.floor((F.col("ts_millis") + F.lit(lookback_ms)) / F.lit(step_ms)) * F.lit(step_ms)).cast("bigint")
    s = s.withColumn("ts_ms", F.explode(F.sequence(first_t, last_t, F.lit(step_ms))))
    latest = s.groupBy("series", "ts_ms").agg(
        F.max_by("value", "ts_millis").alias("value"), F.first(F.col("lmap")[by]).alias(by)
    )
    return latest.groupBy("ts_ms", by).agg(F.sum("value").alias("value"))


def mean_of_rates(rates: DataFrame, sum_metric: str, count_metric: str, labels: list[str]) -> DataFrame:
    """rate(sum) / rate(count) for series with equal labels at each instant (null when the
    count rate is 0)."""
    label_key = F.expr("substr(series, length(metric) + 1)")
    s = rates.filter(F.col("metric") == sum_metric).select(
        "ts_ms", label_key.alias("_lk"), "lmap", F.col("rate").alias("_rs")
    )
    c = rates.filter(F.col("metric") == count_metric).select("ts_ms", label_key.alias("_lk"), F.col("rate").alias("_rc"))
    j = s.join(c, ["ts_ms", "_lk"])
    mean = F.when(F.col("_rc") != 0, F.col("_rs") / F.col("_rc"))
    return j.select("ts_ms", *[F.col("lmap")[k].alias(k) for k in labels], mean.alias("mean"))


def send_lookup_latency(rates: DataFrame, qs: list[float]) -> DataFrame:
    """Latency quantiles of event sends by topic and of state lookups by operation."""
    kinds = [
        ("send", "kafka_producer_send_duration_seconds_bucket", "topic"),
        ("lookup", "redis_lookup_duration_seconds_bucket", "op"),
    ]
    kind = F.coalesce(*[F.when(F.col("metric") == metric, F.lit(name)) for name, metric, _ in kinds])
    target = F.coalesce(*[F.when(F.col("metric") == metric, F.col("lmap")[label]) for _, metric, label in kinds])
    timed = rates.where(F.col("metric").isin([metric for _, metric, _ in kinds]))
    buckets = timed.select("ts_ms", kind.alias("kind"), target.alias("target"), F.col("lmap")["le"].alias("le"), "rate")
    return bucket_quantiles(buckets, ["ts_ms", "kind", "target"], qs)


#: Latency that a load test must stay within: quantile and seconds.
LATENCY_TARGETS = {0.5: 0.005, 0.95: 0.015, 0.99: 0.030}


def load_test_report(samples: DataFrame) -> DataFrame:
    """Per ad-server instance, taken as one load-test run: request rate, share of errors, mean
    latency, percentiles, and whether these are within ``LATENCY_TARGETS``."""
    name = "adserver_request_duration_seconds"
    s = with_series(samples.where(F.col("metric").isin([f"{name}_{part}" for part in ("bucket", "count", "sum")])).distinct())
    previous = F.lag("value").over(Window.partitionBy("series").orderBy("ts_millis"))
    grown = F.when(F.col("value") >= previous, F.col("value") - previous).when(previous.isNotNull(), F.col("value"))
    s = s.select(
        F.col("lmap")["instance"].alias("instance"), F.col("lmap")["outcome"].alias("outcome"), F.col("lmap")["le"].alias("le"),
        F.substring_index("metric", "_", -1).alias("part"), "ts_millis", F.coalesce(grown, F.lit(0.0)).alias("rate"),
    )
    counted = F.col("part") == "count"
    runs = s.where("part <> 'bucket'").groupBy("instance").agg(
        F.min(F.when(counted, F.col("ts_millis"))).alias("start_ms"),
        F.max(F.when(counted, F.col("ts_millis"))).alias("end_ms"),
        F.coalesce(F.sum(F.when(counted, F.col("rate"))), F.lit(0.0)).alias("requests"),
        F.coalesce(F.sum(F.when(counted & (F.col("outcome") == "error"), F.col("rate"))), F.lit(0.0)).alias("errors"),
        F.sum(F.when(F.col("part") == "sum", F.col("rate"))).alias("seconds"),
    )
    quantiles = bucket_quantiles(s.where("part = 'bucket'"), ["instance"], list(LATENCY_TARGETS))
    names = {q: f"p{round(q * 100)}_s" for q in LATENCY_TARGETS}
    wide = quantiles.groupBy("instance").agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(c) for q, c in names.items()])
    met = F.lit(True)
    for q, most in LATENCY_TARGETS.items():
        met = met & (F.col(names[q]) <= most)
    return runs.join(wide, "instance", "left").select(
        "instance", "start_ms", "end_ms", "requests",
        F.try_divide("requests", (F.col("end_ms") - F.col("start_ms")) / 1000).alias("requests_per_s"),
        F.try_divide("errors", "requests").alias("error_share"),
        F.try_divide("seconds", "requests").alias("mean_s"),
        *names.values(),
        F.when(F.col("requests") > 0, met).alias("meets_target"),
    )
