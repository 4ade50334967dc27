SELECT service, minute_bucket, request_count, error_rate, p95_latency_ms,
       request_count >= 1 AND (error_rate >= 0.5 OR COALESCE(p95_latency_ms >= 1000, false)) AS degraded
FROM gold
WHERE service IS NOT NULL AND minute_bucket IS NOT NULL
