-- Active campaign count and snapshot age between the default load and read times.
SELECT count(*) FILTER (WHERE active) AS active_campaigns, greatest(1772582400000 // 1000 - 1772409600000 // 1000, 0) AS age_seconds
FROM campaigns
