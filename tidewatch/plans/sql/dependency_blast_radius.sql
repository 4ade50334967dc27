SELECT dependency, count(*)::BIGINT AS errors, list_sort(list_distinct(list(service))) AS services,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM silver WHERE status_code >= 500 AND dependency IS NOT NULL
GROUP BY dependency
