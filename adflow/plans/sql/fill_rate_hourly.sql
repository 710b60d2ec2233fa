-- Hourly outcomes, fill rate and spend from result events, once per request id.
WITH ev AS (SELECT DISTINCT ON (request_id) * FROM auction_events)
SELECT (ts_millis // 3600000) * 3600000 AS hour_start_ms, count(*) AS events,
       count(*) FILTER (WHERE outcome = 'FILLED') AS filled,
       count(*) FILTER (WHERE outcome = 'NO_FILL_BLOCKING') AS no_fill_blocking,
       count(*) FILTER (WHERE outcome = 'NO_FILL_FREQ_COMPSEP') AS no_fill_freq_compsep,
       count(*) FILTER (WHERE outcome = 'NO_FILL_FLOOR') AS no_fill_floor,
       count(*) FILTER (WHERE outcome = 'NO_FILL_OTHER') AS no_fill_other,
       count(*) FILTER (WHERE outcome = 'FILLED') / count(*) AS fill_rate,
       sum(winner_price) FILTER (WHERE outcome = 'FILLED') / 1000 AS spend
FROM ev GROUP BY 1
