-- Daily impressions, distinct users and spend per campaign; identical redeliveries count once.
WITH imps AS (
    SELECT DISTINCT user_id, campaign_id, creative_id, category, price, ts_millis
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
)
SELECT CAST(to_timestamp(ts_millis // 1000) AS DATE) AS day, campaign_id,
       count(*) AS impressions, count(DISTINCT user_id) AS users, sum(price) / 1000 AS spend
FROM imps GROUP BY ALL
