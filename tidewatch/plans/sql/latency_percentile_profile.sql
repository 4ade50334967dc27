SELECT service, count(*)::BIGINT AS events,
       quantile_cont(latency_ms, 0.50) AS p50_latency_ms, quantile_cont(latency_ms, 0.90) AS p90_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM silver GROUP BY service
