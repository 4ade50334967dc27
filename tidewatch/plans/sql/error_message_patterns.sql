SELECT pattern, count(*)::BIGINT AS errors,
       COALESCE(list_sort(list(DISTINCT service) FILTER (WHERE service IS NOT NULL)), []) AS services,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*) FILTER (WHERE recent)::BIGINT AS recent_errors,
       count(*) FILTER (WHERE recent) > 0 AND count(*) FILTER (WHERE NOT recent) = 0 AS is_new
FROM (SELECT *, regexp_replace(regexp_extract(message, '^[^\n\r]*'), '[0-9]+', '#', 'g') AS pattern,
             date_trunc('minute', event_ts) >= (SELECT max(event_ts) FROM silver) - INTERVAL 5 MINUTE AS recent
      FROM silver WHERE status_code >= 500 AND message IS NOT NULL)
GROUP BY pattern
