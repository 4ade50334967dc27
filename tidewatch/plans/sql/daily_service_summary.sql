SELECT service, CAST(event_ts AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 500)::BIGINT AS errors,
       count(*) FILTER (WHERE status_code >= 500)::DOUBLE / count(*) AS error_rate,
       quantile_cont(latency_ms, 0.50) AS p50_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       count(DISTINCT endpoint)::BIGINT AS endpoints, count(DISTINCT region)::BIGINT AS regions
FROM silver GROUP BY ALL
