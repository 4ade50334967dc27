SELECT service, minute_bucket, request_count, error_count, error_rate, p95_latency_ms FROM gold
