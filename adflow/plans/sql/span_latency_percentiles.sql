-- Exact count, sum, max and nearest-rank percentiles of span durations per service, name and tag.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM trace_spans),
d AS (
    SELECT service, name,
           coalesce(list_filter(attributes, lambda x: x.key = 'outcome')[1].value, list_filter(attributes, lambda x: x.key = 'stage')[1].value,
                    list_filter(attributes, lambda x: x.key = 'topic')[1].value, list_filter(attributes, lambda x: x.key = 'op')[1].value, '') AS tag,
           duration_us / 1000000.0 AS d
    FROM s WHERE duration_us IS NOT NULL
)
SELECT service, name, tag, count(*) AS count, sum(d) AS sum_s, max(d) AS max_s,
       quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.95) AS p95, quantile_disc(d, 0.99) AS p99
FROM d GROUP BY 1, 2, 3
