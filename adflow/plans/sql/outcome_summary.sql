SELECT day, count(*) AS requests, count(*) FILTER (WHERE outcome = 'FILLED') AS filled,
       count(*) FILTER (WHERE outcome <> 'FILLED') AS no_fill, count(*) FILTER (WHERE outcome IS NULL) AS error,
       count(*) FILTER (WHERE outcome = 'FILLED') / count(*) AS fill_rate
FROM (
    SELECT CAST(make_timestamp(l.received_ms * 1000) AS DATE) AS day, d.outcome
    FROM (SELECT DISTINCT log_id, received_ms FROM bid_log) l LEFT JOIN ({auction_decisions}) d USING (log_id)
) GROUP BY day
