SELECT category, count(*) AS candidates, count(*) FILTER (WHERE by_category) AS by_category,
       count(*) FILTER (WHERE by_advertiser) AS by_advertiser, count(*) FILTER (WHERE by_category OR by_advertiser) AS blocked,
       count(*) FILTER (WHERE by_category OR by_advertiser) / count(*) AS blocked_share
FROM ({candidates}) GROUP BY category
