SELECT e.service, e.events, e.p95_latency_ms, r.p95_latency_ms AS max_minute_p95
FROM (SELECT service, count(*)::BIGINT AS events, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
      FROM recent_events GROUP BY service) e
LEFT JOIN recent r ON r.service IS NOT DISTINCT FROM e.service
