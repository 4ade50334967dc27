SELECT i.service, i.incident_start, count(*)::BIGINT AS requests,
       (count(*) FILTER (WHERE s.status_code >= 500))::BIGINT AS errors,
       (count(*) FILTER (WHERE s.status_code >= 500))::DOUBLE / count(*) AS error_rate,
       quantile_cont(s.latency_ms, 0.95) AS p95_latency_ms,
       list_sort(list_distinct(list(s.endpoint) FILTER (WHERE s.status_code >= 500))) AS endpoints,
       list_sort(list_distinct(list(s.region) FILTER (WHERE s.status_code >= 500))) AS regions
FROM incidents i
JOIN silver s ON s.service = i.service AND s.event_ts >= i.incident_start AND s.event_ts < i.incident_end
GROUP BY i.service, i.incident_start
