-- Per stage: events that reached it and survivors' sum, max and mean, once per request id.
WITH ev AS (SELECT DISTINCT ON (request_id) * FROM auction_events),
s AS (
    SELECT 'initial' AS stage, candidates_initial AS v FROM ev
    UNION ALL SELECT 'blocking', candidates_after_blocking FROM ev WHERE candidates_initial > 0
    UNION ALL SELECT 'freq+compsep', candidates_after_freq_compsep FROM ev WHERE candidates_after_blocking > 0
    UNION ALL SELECT 'floor', candidates_after_floor FROM ev WHERE candidates_after_freq_compsep > 0
    UNION ALL SELECT 'selection', 1 FROM ev WHERE candidates_after_floor > 0
), names AS (SELECT unnest(['initial', 'blocking', 'freq+compsep', 'floor', 'selection']) AS stage)
SELECT n.stage, count(s.v) AS reached, coalesce(sum(s.v), 0) AS sum_survivors, max(s.v) AS max_survivors,
       sum(s.v) / nullif(count(s.v), 0) AS mean_survivors
FROM names n LEFT JOIN s USING (stage) GROUP BY n.stage
