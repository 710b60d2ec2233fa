SELECT r.*, k.id AS creative_id, c.id AS campaign_id, a.domain AS advertiser_domain, c.category,
       CAST(c.bid_price AS DOUBLE) AS bid_price, c.frequency_cap,
       list_contains(r.bcat, c.category) AS by_category, list_contains(r.badv, a.domain) AS by_advertiser
FROM ({requests}) r
JOIN creatives k ON k.width = r.banner_w AND k.height = r.banner_h
JOIN campaigns c ON c.id = k.campaign_id AND c.active
JOIN advertisers a ON a.id = c.advertiser_id
