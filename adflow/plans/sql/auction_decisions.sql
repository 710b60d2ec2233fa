-- Decisions without frequency state, stated directly over the landed tables (DuckDB).
-- Ties at the top bid go to the highest 28-bit md5 prefix of '42|{log_id}|{creative_id}'.
WITH lines AS (
    SELECT DISTINCT ON (log_id) log_id, received_ms, body FROM bid_log
), parsed AS (
    SELECT log_id, received_ms, try_cast(body AS JSON) AS j FROM lines
), req AS (
    SELECT log_id, received_ms AS ts_millis,
           j->>'$.id' AS request_id,
           coalesce(j->>'$.user.id', j->>'$.user.buyeruid', 'anonymous') AS user_id,
           CAST(j->>'$.imp[0].banner.w' AS INT) AS w,
           CAST(j->>'$.imp[0].banner.h' AS INT) AS h,
           coalesce(CAST(j->>'$.imp[0].bidfloor' AS DOUBLE), 0.0) AS bidfloor,
           coalesce(CAST(j->'$.bcat' AS VARCHAR[]), []) AS bcat,
           coalesce(CAST(j->'$.badv' AS VARCHAR[]), []) AS badv,
           j
    FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND (j->>'$.id') IS NOT NULL
      AND json_array_length(j->'$.imp') > 0
      AND NOT EXISTS (
          SELECT 1 FROM unnest(CAST(j->'$.imp' AS JSON[])) AS u(i)
          WHERE (i->>'$.id') IS NULL OR (i->'$.banner') IS NULL OR json_type(i->'$.banner') = 'NULL'
             OR (i->>'$.banner.w') IS NULL OR (i->>'$.banner.h') IS NULL)
      AND NOT ((j->'$.site') IS NOT NULL AND json_type(j->'$.site') <> 'NULL' AND (j->>'$.site.id') IS NULL)
), offers AS (
    SELECT c.id AS campaign_id, c.category, CAST(c.bid_price AS DOUBLE) AS bid_price, c.frequency_cap,
           a.domain AS advertiser_domain, cr.id AS creative_id, cr.width, cr.height
    FROM campaigns c JOIN advertisers a ON a.id = c.advertiser_id
    JOIN creatives cr ON cr.campaign_id = c.id
    WHERE c.active
), cand AS (
    SELECT r.log_id, o.*,
           NOT (list_contains(r.bcat, o.category) OR list_contains(r.badv, o.advertiser_domain)) AS k1,
           o.frequency_cap > 0 AS k2,
           (r.bidfloor <= 0 OR o.bid_price >= r.bidfloor) AS k3
    FROM req r JOIN offers o ON o.width = r.w AND o.height = r.h
), counts AS (
    SELECT log_id,
           arg_max(creative_id, CAST(round(bid_price * 10000) AS BIGINT) * 268435456
                   + CAST(('0x' || substr(md5(concat_ws('|', '42', CAST(log_id AS VARCHAR), creative_id)), 1, 7)) AS BIGINT))
               FILTER (WHERE k1 AND k2 AND k3) AS winner_creative_id,
           count(*) AS n0,
           count(*) FILTER (WHERE k1) AS n1,
           count(*) FILTER (WHERE k1 AND k2) AS n2,
           count(*) FILTER (WHERE k1 AND k2 AND k3) AS n3,
           max(bid_price) FILTER (WHERE k1 AND k2 AND k3) AS top
    FROM cand GROUP BY log_id
)
SELECT r.log_id, r.request_id, r.user_id, r.ts_millis,
       CASE WHEN coalesce(c.n0, 0) = 0 OR c.n1 = 0 THEN 'NO_FILL_BLOCKING'
            WHEN c.n2 = 0 THEN 'NO_FILL_FREQ_COMPSEP'
            WHEN c.n3 = 0 THEN 'NO_FILL_FLOOR' ELSE 'FILLED' END AS outcome,
       CASE WHEN coalesce(c.n0, 0) = 0 THEN 200 WHEN c.n1 = 0 THEN 201
            WHEN c.n2 = 0 THEN 202 WHEN c.n3 = 0 THEN 203 END AS nbr,
       w.campaign_id AS winner_campaign_id, c.winner_creative_id, c.top AS winner_price,
       CAST(coalesce(c.n0, 0) AS INT) AS candidates_initial,
       CAST(coalesce(c.n1, 0) AS INT) AS candidates_after_blocking,
       CAST(coalesce(c.n2, 0) AS INT) AS candidates_after_freq_compsep,
       CAST(coalesce(c.n3, 0) AS INT) AS candidates_after_floor
FROM req r LEFT JOIN counts c USING (log_id)
LEFT JOIN (SELECT DISTINCT creative_id, campaign_id FROM offers) w ON w.creative_id = c.winner_creative_id
