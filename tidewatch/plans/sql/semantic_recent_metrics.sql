SELECT service, sum(request_count)::BIGINT AS total_requests, sum(error_count)::BIGINT AS total_errors,
       avg(error_rate) AS avg_error_rate, max(p95_latency_ms) AS worst_p95_latency
FROM gold
WHERE minute_bucket >= (SELECT max(event_ts) FROM silver) - INTERVAL 5 MINUTE
GROUP BY service
