SELECT event_id, service, event_ts, landed_at, skew_seconds
FROM (SELECT *, date_diff('microsecond', event_ts, landed_at) / 1000000.0 AS skew_seconds FROM silver)
WHERE event_ts IS NOT NULL AND (event_ts > landed_at OR skew_seconds > 86400)
