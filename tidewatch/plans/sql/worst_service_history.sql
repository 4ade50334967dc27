SELECT minute_bucket, service, requests, errors, error_rate, p95_latency_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY minute_bucket ORDER BY error_rate DESC, service ASC NULLS LAST) AS r
    FROM (
        SELECT m.minute_bucket, w.service, sum(w.request_count)::BIGINT AS requests,
               sum(w.error_count)::BIGINT AS errors,
               CASE WHEN sum(w.request_count) = 0 THEN 0.0
                    ELSE sum(w.error_count)::DOUBLE / sum(w.request_count) END AS error_rate,
               max(w.p95_latency_ms) AS p95_latency_ms
        FROM (SELECT DISTINCT minute_bucket FROM gold WHERE minute_bucket IS NOT NULL) m
        JOIN gold w ON w.minute_bucket BETWEEN m.minute_bucket - INTERVAL 5 MINUTE AND m.minute_bucket
        GROUP BY m.minute_bucket, w.service
    )
)
WHERE r = 1
