-- Decisions with the frequency state visible at each request's receive time (DuckDB):
-- window counts from the impression log, visible two seconds after the window ends; counters
-- reset after a 24 h gap and expire 24 h after the last visible write; recent categories are
-- those won within the hour before the user's latest visible win.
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
), imp AS (
    SELECT *, (ts_millis // 10000) * 10000 + 10000 AS window_end_ms,
           max(ts_millis) OVER (ORDER BY ingest_ms, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM impression_log
    WHERE coalesce(user_id, campaign_id, creative_id, category, CAST(price AS VARCHAR), CAST(ts_millis AS VARCHAR)) IS NOT NULL
), w AS (
    SELECT user_id, campaign_id, window_end_ms, arg_min(category, (ts_millis, category)) AS category, count(*) AS c
    FROM imp WHERE m IS NULL OR m < window_end_ms + 4000 GROUP BY 1, 2, 3
), g AS (
    SELECT *, CASE WHEN window_end_ms - lag(window_end_ms) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end_ms)
                        > 86400000 THEN 1 ELSE 0 END AS reset
    FROM w
), s AS (
    SELECT *, sum(reset) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end_ms ROWS UNBOUNDED PRECEDING) AS sess FROM g
), ch AS (
    SELECT user_id, campaign_id, window_end_ms + 2000 AS vis,
           sum(c) OVER (PARTITION BY user_id, campaign_id, sess ORDER BY window_end_ms ROWS UNBOUNDED PRECEDING) AS count_after
    FROM s
), ce AS (
    SELECT DISTINCT user_id, category, window_end_ms AS e, window_end_ms + 2000 AS vis FROM w
), ue AS (
    SELECT DISTINCT user_id, window_end_ms AS e, window_end_ms + 2000 AS vis FROM w
), lw AS (
    SELECT r.log_id, ue.e AS latest FROM req r ASOF LEFT JOIN ue ON r.user_id = ue.user_id AND r.ts_millis >= ue.vis
), cand0 AS (
    SELECT r.log_id, r.user_id, r.ts_millis, r.bidfloor, o.*,
           NOT (list_contains(r.bcat, o.category) OR list_contains(r.badv, o.advertiser_domain)) AS k1,
           (r.bidfloor <= 0 OR o.bid_price >= r.bidfloor) AS k3
    FROM req r JOIN offers o ON o.width = r.w AND o.height = r.h
), cand1 AS (
    SELECT c.*, CASE WHEN ch.vis IS NOT NULL AND c.ts_millis - ch.vis <= 86400000 THEN ch.count_after ELSE 0 END AS cnt
    FROM cand0 c ASOF LEFT JOIN ch ON c.user_id = ch.user_id AND c.campaign_id = ch.campaign_id AND c.ts_millis >= ch.vis
), cand2 AS (
    SELECT c.*, ce.e AS cat_e FROM cand1 c ASOF LEFT JOIN ce ON c.user_id = ce.user_id AND c.category = ce.category AND c.ts_millis >= ce.vis
), cand AS (
    SELECT c.*,
           CASE WHEN c.user_id = '' THEN c.frequency_cap > 0
                ELSE c.cnt < c.frequency_cap AND NOT coalesce(c.cat_e > lw.latest - 3600000, false) END AS k2
    FROM cand2 c LEFT JOIN lw USING (log_id)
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
SELECT r.log_id, r.user_id,
       CASE WHEN coalesce(c.n0, 0) = 0 OR c.n1 = 0 THEN 'NO_FILL_BLOCKING'
            WHEN c.n2 = 0 THEN 'NO_FILL_FREQ_COMPSEP'
            WHEN c.n3 = 0 THEN 'NO_FILL_FLOOR' ELSE 'FILLED' END AS outcome,
       CASE WHEN coalesce(c.n0, 0) = 0 THEN 200 WHEN c.n1 = 0 THEN 201
            WHEN c.n2 = 0 THEN 202 WHEN c.n3 = 0 THEN 203 END AS nbr,
       wc.campaign_id AS winner_campaign_id, c.top AS winner_price,
       CAST(coalesce(c.n0, 0) AS INT) AS candidates_initial,
       CAST(coalesce(c.n1, 0) AS INT) AS candidates_after_blocking,
       CAST(coalesce(c.n2, 0) AS INT) AS candidates_after_freq_compsep,
       CAST(coalesce(c.n3, 0) AS INT) AS candidates_after_floor
FROM req r LEFT JOIN counts c USING (log_id)
LEFT JOIN (SELECT DISTINCT creative_id, campaign_id FROM offers) wc ON wc.creative_id = c.winner_creative_id
