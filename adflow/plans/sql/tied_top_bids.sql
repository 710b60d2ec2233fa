SELECT log_id, creative_id, campaign_id, bid_price, CAST(count(*) OVER (PARTITION BY log_id) AS INT) AS ties
FROM (
    SELECT *, max(bid_price) OVER (PARTITION BY log_id) AS top FROM ({candidates})
    WHERE NOT by_category AND NOT by_advertiser AND frequency_cap > 0 AND (bidfloor <= 0 OR bid_price >= bidfloor)
) WHERE bid_price = top
