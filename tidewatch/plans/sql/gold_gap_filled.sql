SELECT s.service, s.minute_bucket,
       COALESCE(g.request_count, 0)::BIGINT AS request_count, COALESCE(g.error_count, 0)::BIGINT AS error_count,
       COALESCE(g.error_rate, 0.0) AS error_rate, g.p95_latency_ms, g.request_count IS NULL AS filled
FROM (
    SELECT service,
           unnest(generate_series((SELECT max(minute_bucket) FROM gold) - INTERVAL 59 MINUTE,
                                  (SELECT max(minute_bucket) FROM gold), INTERVAL 1 MINUTE)) AS minute_bucket
    FROM (SELECT DISTINCT service FROM gold
          WHERE service IS NOT NULL
            AND minute_bucket >= (SELECT max(minute_bucket) FROM gold) - INTERVAL 59 MINUTE)
) s
LEFT JOIN gold g ON g.service = s.service AND g.minute_bucket = s.minute_bucket
