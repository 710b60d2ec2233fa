-- 10 s window counts per user and campaign over every event not dropped as too late.
WITH r AS (
    SELECT *, (ts_millis // 10000) * 10000 + 10000 AS window_end_ms,
           max(ts_millis) OVER (ORDER BY ingest_ms, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
)
SELECT user_id, campaign_id, window_end_ms, arg_min(category, (ts_millis, category)) AS category, count(*) AS count
FROM r WHERE m IS NULL OR m < window_end_ms + 4000
GROUP BY 1, 2, 3
