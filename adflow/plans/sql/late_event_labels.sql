-- Lateness label of every impression record from the highest event time that arrived before it.
WITH r AS (
    SELECT ingest_seq, ts_millis, (ts_millis // 10000) * 10000 + 10000 AS window_end_ms,
           max(ts_millis) OVER (ORDER BY ingest_ms, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
)
SELECT ingest_seq, window_end_ms,
       CASE WHEN m IS NULL OR m < window_end_ms + 2000 THEN 'on_time'
            WHEN m < window_end_ms + 4000 THEN 'late_accepted' ELSE 'dropped' END AS label,
       CASE WHEN m IS NULL OR m < ts_millis THEN 0 ELSE m - ts_millis END AS lateness_ms
FROM r
