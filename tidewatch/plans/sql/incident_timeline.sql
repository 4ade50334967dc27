SELECT i.service, i.incident_start, g.minute_bucket, g.request_count, g.error_count, g.error_rate,
       g.p95_latency_ms,
       g.request_count >= 1 AND (g.error_rate >= 0.5 OR COALESCE(g.p95_latency_ms >= 1000, false)) AS degraded
FROM incidents i
JOIN gold g ON g.service = i.service
           AND g.minute_bucket >= i.incident_start - INTERVAL 5 MINUTE AND g.minute_bucket < i.incident_end
