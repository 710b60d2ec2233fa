"""Dashboard and tracing jobs over scraped metrics and exported spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.operators import metrics as M
from adflow.operators import traces as TR
from adflow.sources.tables import read_table


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.counter_rate(read_table(spark, data_dir, "metric_scrapes"))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir).select("series", "ts_ms", "rate")


def _quantiles(spark, data_dir, metric, by, qs):
    r = _rates(spark, data_dir).filter(F.col("metric") == metric)
    return M.histogram_quantile(r, by, qs)


def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quantiles(spark, data_dir, "adserver_request_duration_seconds_bucket", ["outcome"], [0.5, 0.95, 0.99])


def stage_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _quantiles(spark, data_dir, "adserver_stage_duration_seconds_bucket", ["stage"], [0.95])
    return q.select("ts_ms", "stage", "value")


def freq_call_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _quantiles(spark, data_dir, "frequency_grpc_duration_seconds_bucket", ["outcome"], [0.95])
    return q.select("ts_ms", "outcome", "value")


def send_lookup_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.send_lookup_latency(_rates(spark, data_dir), [0.5, 0.95, 0.99])


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.load_test_report(read_table(spark, data_dir, "metric_scrapes"))


def candidates_surviving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_of_rates(
        _rates(spark, data_dir),
        "adserver_candidates_surviving_sum",
        "adserver_candidates_surviving_count",
        ["instance", "stage"],
    )


def heap_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    g = M.gauge_sum_at_steps(
        read_table(spark, data_dir, "metric_scrapes"), "jvm_memory_used_bytes", {"area": "heap"}, "service"
    )
    return g.select("ts_ms", "service", F.col("value").alias("bytes"))


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.span_durations(read_table(spark, data_dir, "trace_spans"))


def span_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.latency_percentiles(_durations(spark, data_dir))


def span_latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.latency_percentiles_approx(_durations(spark, data_dir))


def span_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.latency_histogram(_durations(spark, data_dir))


def trace_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trace_stage_breakdown(read_table(spark, data_dir, "trace_spans"))
