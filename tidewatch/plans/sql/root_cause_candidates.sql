SELECT service, dependency, message, errors, status_500, status_503, p95_latency_ms, share,
       (row_number() OVER (PARTITION BY service
                           ORDER BY share DESC, dependency ASC NULLS LAST, message ASC NULLS LAST))::INTEGER AS rank
FROM (
    SELECT service, dependency, message, count(*)::BIGINT AS errors,
           (count(*) FILTER (WHERE status_code = 500))::BIGINT AS status_500,
           (count(*) FILTER (WHERE status_code = 503))::BIGINT AS status_503,
           quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
           count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY service) AS share
    FROM recent_events WHERE status_code >= 500
    GROUP BY service, dependency, message
)
