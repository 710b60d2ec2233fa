-- Daily impressions, campaigns and spend per advertiser of the impression's campaign.
WITH imps AS (
    SELECT DISTINCT user_id, campaign_id, creative_id, category, price, ts_millis
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
)
SELECT CAST(to_timestamp(i.ts_millis // 1000) AS DATE) AS day, c.advertiser_id, any_value(a.name) AS advertiser_name,
       count(*) AS impressions, count(DISTINCT i.campaign_id) AS campaigns, sum(i.price) / 1000 AS spend
FROM imps i LEFT JOIN campaigns c ON c.id = i.campaign_id LEFT JOIN advertisers a ON a.id = c.advertiser_id
GROUP BY 1, 2
