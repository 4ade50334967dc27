SELECT service, region, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status_code >= 500)::BIGINT AS errors,
       count(*) FILTER (WHERE status_code >= 500)::DOUBLE / count(*) AS error_rate,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM recent_events GROUP BY ALL
