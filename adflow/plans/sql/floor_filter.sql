SELECT log_id, creative_id, bid_price, bidfloor, bidfloor <= 0 OR bid_price >= bidfloor AS kept
FROM ({candidates}) WHERE NOT by_category AND NOT by_advertiser
