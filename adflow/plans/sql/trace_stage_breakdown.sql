-- Per traced bid request: outcome, total latency and time in each stage.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM trace_spans),
root AS (
    SELECT trace_id, list_filter(attributes, lambda x: x.key = 'outcome')[1].value AS outcome, duration_us AS total_us
    FROM s WHERE parent_span_id IS NULL AND name = 'POST /openrtb/bid'
)
SELECT r.trace_id, r.outcome, r.total_us,
       max(duration_us) FILTER (WHERE name = 'rule.blocking') AS blocking_us,
       max(duration_us) FILTER (WHERE name = 'rule.freq+compsep') AS freq_us,
       max(duration_us) FILTER (WHERE name = 'rule.floor') AS floor_us,
       max(duration_us) FILTER (WHERE name = 'rule.selection') AS selection_us,
       max(duration_us) FILTER (WHERE name = 'frequency.EnrichForAuction') AS lookup_us
FROM root r LEFT JOIN s USING (trace_id) GROUP BY r.trace_id, r.outcome, r.total_us
