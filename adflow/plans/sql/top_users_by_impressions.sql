-- The 100 users with most distinct impressions, ranked by count then user id.
WITH imps AS (
    SELECT DISTINCT user_id, campaign_id, creative_id, category, price, ts_millis
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
), per AS (
    SELECT user_id, count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns FROM imps GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, user_id) AS INT) AS rank, user_id, impressions, campaigns,
       impressions / (SELECT count(*) FROM imps) AS share
FROM per ORDER BY rank LIMIT 100
