SELECT i.ingest_seq, i.campaign_id, c.id IS NOT NULL AS in_snapshot, c.advertiser_id, a.domain AS advertiser_domain,
       c.category AS campaign_category, CAST(c.bid_price AS DOUBLE) AS bid_price, c.frequency_cap
FROM impression_log i
LEFT JOIN campaigns c ON c.id = i.campaign_id AND c.active LEFT JOIN advertisers a ON a.id = c.advertiser_id
WHERE coalesce(i.user_id, i.campaign_id, i.creative_id, i.category, CAST(i.price AS VARCHAR), CAST(i.ts_millis AS VARCHAR)) IS NOT NULL
