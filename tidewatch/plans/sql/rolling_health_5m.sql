SELECT g.service, g.minute_bucket, sum(w.request_count)::BIGINT AS requests, sum(w.error_count)::BIGINT AS errors,
       CASE WHEN sum(w.request_count) = 0 THEN 0.0
            ELSE sum(w.error_count)::DOUBLE / sum(w.request_count) END AS error_rate,
       max(w.p95_latency_ms) AS p95_latency_ms
FROM gold g
JOIN gold w ON w.service = g.service
           AND w.minute_bucket BETWEEN g.minute_bucket - INTERVAL 4 MINUTE AND g.minute_bucket
WHERE g.service IS NOT NULL AND g.minute_bucket IS NOT NULL
GROUP BY g.service, g.minute_bucket
