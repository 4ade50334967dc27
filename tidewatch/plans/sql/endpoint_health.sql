SELECT service, endpoint, date_trunc('minute', event_ts) AS minute_bucket,
       count(*)::BIGINT AS request_count, count(*) FILTER (WHERE status_code >= 500)::BIGINT AS error_count,
       count(*) FILTER (WHERE status_code >= 500)::DOUBLE / count(*) AS error_rate,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM silver GROUP BY ALL
