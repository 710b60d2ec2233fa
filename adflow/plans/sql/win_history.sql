-- Win history from window counts: highest score per member, kept within an hour of the user's latest window.
WITH r AS (
    SELECT *, (ts_millis // 10000) * 10000 + 10000 AS window_end_ms,
           max(ts_millis) OVER (ORDER BY ingest_ms, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
), w AS (
    SELECT user_id, campaign_id, window_end_ms, arg_min(category, (ts_millis, category)) AS category
    FROM r WHERE m IS NULL OR m < window_end_ms + 4000 GROUP BY 1, 2, 3
), mem AS (
    SELECT user_id, campaign_id, category, max(window_end_ms) AS score_ms FROM w GROUP BY 1, 2, 3
), kept AS (
    SELECT * FROM mem QUALIFY score_ms > max(score_ms) OVER (PARTITION BY user_id) - 3600000
)
SELECT *, CAST(count(*) OVER (PARTITION BY user_id) AS INT) AS size FROM kept
