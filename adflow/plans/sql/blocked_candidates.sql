SELECT log_id, creative_id, campaign_id,
       CASE WHEN by_category AND by_advertiser THEN 'both' WHEN by_category THEN 'category' ELSE 'advertiser' END AS reason
FROM ({candidates}) WHERE by_category OR by_advertiser
