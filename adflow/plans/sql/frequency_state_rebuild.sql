-- Counters live at the end of the logged days, rebuilt from the window counts.
WITH r AS (
    SELECT *, (ts_millis // 10000) * 10000 + 10000 AS window_end_ms,
           max(ts_millis) OVER (ORDER BY ingest_ms, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
), w AS (
    SELECT user_id, campaign_id, window_end_ms, count(*) AS c
    FROM r WHERE m IS NULL OR m < window_end_ms + 4000 GROUP BY 1, 2, 3
    HAVING window_end_ms <= 1772582400000
), g AS (
    SELECT *, CASE WHEN window_end_ms - lag(window_end_ms) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end_ms)
                        > 86400000 THEN 1 ELSE 0 END AS reset
    FROM w
), s AS (
    SELECT *, sum(reset) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end_ms ROWS UNBOUNDED PRECEDING) AS sess
    FROM g
), last AS (
    SELECT user_id, campaign_id, max(sess) AS ls, max(window_end_ms) AS last_write_ms FROM s GROUP BY 1, 2
)
SELECT s.user_id, s.campaign_id, sum(s.c) AS count, l.last_write_ms
FROM s JOIN last l ON l.user_id = s.user_id AND l.campaign_id = s.campaign_id AND s.sess = l.ls
WHERE 1772582400000 - l.last_write_ms <= 86400000
GROUP BY s.user_id, s.campaign_id, l.last_write_ms
