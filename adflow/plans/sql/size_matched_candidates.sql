SELECT log_id, creative_id, campaign_id, advertiser_domain, category, bid_price FROM ({candidates})
