"""Latency reports from exported trace spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.functions.columns import label
from adflow.operators.reports import distinct_spans, nearest_rank

# Attributes that tag a span, in order of preference.
TAG_KEYS = ["outcome", "stage", "topic", "op"]

# Histogram bucket bounds in seconds, then '+Inf'.
BUCKET_BOUNDS = ["0.001", "0.0025", "0.005", "0.01", "0.015", "0.025", "0.05", "0.1"]


def span_durations(spans: DataFrame) -> DataFrame:
    """Finished spans once per span_id with (service, name, tag, seconds)."""
    s = distinct_spans(spans).filter(F.col("duration_us").isNotNull())
    tag = F.coalesce(*[label("attributes", k) for k in TAG_KEYS], F.lit(""))
    return s.select("service", "name", tag.alias("tag"), (F.col("duration_us") / F.lit(1_000_000.0)).alias("d"))


def latency_percentiles(durations: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact count, sum, max and nearest-rank percentiles per (service, name, tag)."""
    aggs = [F.count(F.lit(1)).alias("count"), F.sum("d").alias("sum_s"), F.max("d").alias("max_s")]
    aggs += [nearest_rank("d", q).alias(f"p{int(q * 100)}") for q in qs]
    return durations.groupBy("service", "name", "tag").agg(*aggs)


def latency_percentiles_approx(durations: DataFrame, qs=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate percentiles (Greenwald-Khanna sketches merged across
    partitions; rank error at most 1/accuracy of the group)."""
    qarr = F.array(*[F.lit(q) for q in qs])
    out = durations.groupBy("service", "name", "tag").agg(
        F.count(F.lit(1)).alias("count"), F.percentile_approx("d", qarr, accuracy).alias("_p")
    )
    return out.select(
        "service", "name", "tag", "count", *[F.col("_p")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(qs)]
    )


def latency_histogram(durations: DataFrame, bounds=BUCKET_BOUNDS) -> DataFrame:
    """Cumulative bucket counts per group and bound, empty buckets included."""
    aggs = [F.count_if(F.col("d") <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    aggs.append(F.count(F.lit(1)).alias(f"b{len(bounds)}"))
    g = durations.groupBy("service", "name", "tag").agg(*aggs)
    les = list(bounds) + ["+Inf"]
    pairs = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"b{i}").alias("count")) for i, le in enumerate(les)])
    return g.select("service", "name", "tag", F.explode(pairs).alias("x")).select(
        "service", "name", "tag", "x.le", F.col("x.count").cast("bigint").alias("count")
    )


STAGE_SPANS = {
    "blocking_us": "rule.blocking",
    "freq_us": "rule.freq+compsep",
    "floor_us": "rule.floor",
    "selection_us": "rule.selection",
    "lookup_us": "frequency.EnrichForAuction",
}


def trace_stage_breakdown(spans: DataFrame) -> DataFrame:
    """Per traced bid request with a root span: outcome, total latency and the time in each
    stage (null where the auction stopped earlier or the span is unfinished)."""
    s = distinct_spans(spans)
    root = s.filter(F.col("parent_span_id").isNull() & (F.col("name") == "POST /openrtb/bid")).select(
        "trace_id", label("attributes", "outcome").alias("outcome"), F.col("duration_us").alias("total_us")
    )
    names = list(STAGE_SPANS.values())
    parts = s.filter(F.col("name").isin(names)).groupBy("trace_id").agg(
        *[F.max(F.when(F.col("name") == n, F.col("duration_us"))).alias(c) for c, n in STAGE_SPANS.items()]
    )
    out = root.join(parts, "trace_id", "left")
    return out.select("trace_id", "outcome", "total_us", *STAGE_SPANS.keys())
