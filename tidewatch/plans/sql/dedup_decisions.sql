SELECT event_id, count(*)::BIGINT AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS winner_landed_at,
       count(DISTINCT (event_ts, service, log_level, status_code, latency_ms, endpoint, region, trace_id,
                       dependency, message)) > 1 AS content_changed
FROM typed
GROUP BY event_id
HAVING count(*) >= 2
