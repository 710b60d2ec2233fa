-- Every campaign with its advertiser's domain and the bid as a double.
SELECT c.id, c.advertiser_id, a.domain AS advertiser_domain, c.category, CAST(c.bid_price AS DOUBLE) AS bid_price,
       c.frequency_cap, c.active
FROM campaigns c LEFT JOIN advertisers a ON a.id = c.advertiser_id
