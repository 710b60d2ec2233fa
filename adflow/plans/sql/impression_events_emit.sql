SELECT d.log_id, d.user_id, d.winner_campaign_id AS campaign_id, d.winner_creative_id AS creative_id, c.category,
       d.winner_price AS price, d.ts_millis
FROM ({auction_decisions}) d JOIN campaigns c ON c.id = d.winner_campaign_id
