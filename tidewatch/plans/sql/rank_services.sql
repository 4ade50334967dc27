SELECT service, error_rate, p95_latency_ms,
       (row_number() OVER (ORDER BY error_rate DESC, service ASC NULLS LAST))::INTEGER AS rank
FROM recent
