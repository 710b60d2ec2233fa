-- Per minute: frequency lookups from the ad server, timeouts, errors and their share.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM trace_spans),
c AS (
    SELECT (epoch_us(start_time) // 60000000) * 60000 AS minute_start_ms,
           list_filter(attributes, lambda x: x.key = 'outcome')[1].value AS outcome, status
    FROM s WHERE name = 'frequency.EnrichForAuction' AND service = 'ad-server'
)
SELECT minute_start_ms, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       count(*) FILTER (WHERE status = 'ERROR' AND outcome IS DISTINCT FROM 'timeout') AS errors,
       (count(*) FILTER (WHERE outcome = 'timeout') + count(*) FILTER (WHERE status = 'ERROR' AND outcome IS DISTINCT FROM 'timeout')) / count(*) AS fail_open_share
FROM c GROUP BY 1
