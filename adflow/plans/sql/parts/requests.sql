SELECT log_id, ts_millis, j->>'$.id' AS request_id,
       coalesce(j->>'$.user.id', j->>'$.user.buyeruid', 'anonymous') AS user_id,
       j->>'$.imp[0].id' AS imp_id,
       CAST(j->>'$.imp[0].banner.w' AS INT) AS banner_w, CAST(j->>'$.imp[0].banner.h' AS INT) AS banner_h,
       coalesce(CAST(j->>'$.imp[0].bidfloor' AS DOUBLE), 0.0) AS bidfloor,
       coalesce(CAST(j->'$.bcat' AS VARCHAR[]), []) AS bcat, coalesce(CAST(j->'$.badv' AS VARCHAR[]), []) AS badv
FROM (SELECT DISTINCT ON (log_id) log_id, received_ms AS ts_millis, try_cast(body AS JSON) AS j FROM bid_log)
WHERE json_type(j) = 'OBJECT' AND (j->>'$.id') IS NOT NULL AND json_array_length(j->'$.imp') > 0
  AND NOT EXISTS (
      SELECT 1 FROM unnest(CAST(j->'$.imp' AS JSON[])) AS u(i)
      WHERE (i->>'$.id') IS NULL OR (i->>'$.banner.w') IS NULL OR (i->>'$.banner.h') IS NULL)
  AND NOT (coalesce(json_type(j->'$.site'), 'NULL') <> 'NULL' AND (j->>'$.site.id') IS NULL)
