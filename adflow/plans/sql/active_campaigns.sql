-- Campaigns eligible for auctions.
SELECT id, category, bid_price FROM campaigns WHERE active
