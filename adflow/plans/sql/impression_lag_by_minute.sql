-- Per arrival minute: records, lags and the nearest-rank 99th percentile lag.
WITH r AS (
    SELECT (ingest_ms // 60000) * 60000 AS minute_start_ms, ingest_ms - ts_millis AS lag_ms
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
)
SELECT minute_start_ms, count(*) AS records, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 2000) AS over_2s, count(*) FILTER (WHERE lag_ms > 4000) AS over_4s,
       quantile_disc(lag_ms, 0.99) AS p99_lag_ms
FROM r GROUP BY 1
