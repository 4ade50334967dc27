SELECT service, sum(request_count)::BIGINT AS total_requests, avg(error_rate) AS avg_error_rate,
       max(p95_latency_ms) AS worst_p95_latency, sum(error_count)::BIGINT AS total_errors
FROM gold GROUP BY service
