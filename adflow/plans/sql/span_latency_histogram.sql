-- Cumulative span-duration buckets per service, name and tag, empty buckets included.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM trace_spans),
d AS (
    SELECT service, name,
           coalesce(list_filter(attributes, lambda x: x.key = 'outcome')[1].value, list_filter(attributes, lambda x: x.key = 'stage')[1].value,
                    list_filter(attributes, lambda x: x.key = 'topic')[1].value, list_filter(attributes, lambda x: x.key = 'op')[1].value, '') AS tag,
           duration_us / 1000000.0 AS d
    FROM s WHERE duration_us IS NOT NULL
), b AS (SELECT unnest(['0.001', '0.0025', '0.005', '0.01', '0.015', '0.025', '0.05', '0.1', '+Inf']) AS le),
g AS (SELECT DISTINCT service, name, tag FROM d)
SELECT g.service, g.name, g.tag, b.le,
       (SELECT count(*) FROM d WHERE d.service = g.service AND d.name = g.name AND d.tag = g.tag
          AND (b.le = '+Inf' OR d.d <= CAST(b.le AS DOUBLE))) AS count
FROM g, b
