WITH ids AS (
    SELECT 'advertisers' AS table_name, id FROM advertisers UNION ALL SELECT 'campaigns', id FROM campaigns
    UNION ALL SELECT 'creatives', id FROM creatives
)
SELECT table_name, 'id' AS column_name, 'duplicate_key' AS problem, id AS value, count(*) AS rows
FROM ids WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'advertisers', 'domain', 'duplicate_domain', domain, count(*) FROM advertisers
WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) > 1
UNION ALL
SELECT 'campaigns', 'advertiser_id', 'missing_reference', advertiser_id, count(*) FROM campaigns
WHERE advertiser_id NOT IN (SELECT id FROM advertisers WHERE id IS NOT NULL) GROUP BY advertiser_id
UNION ALL
SELECT 'creatives', 'campaign_id', 'missing_reference', campaign_id, count(*) FROM creatives
WHERE campaign_id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL) GROUP BY campaign_id
