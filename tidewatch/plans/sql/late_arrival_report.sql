SELECT service, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE delay > 60)::BIGINT AS late_events, count(*) FILTER (WHERE delay < 0)::BIGINT AS early_events,
       max(delay) AS max_delay_seconds
FROM (SELECT service, date_diff('microsecond', event_ts, landed_at) / 1000000.0 AS delay FROM silver)
GROUP BY service
