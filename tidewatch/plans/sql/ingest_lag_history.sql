SELECT landed_minute, deliveries, deliveries - coalesce(landed, 0) AS rejected, coalesce(over_target, 0) AS over_target,
       p95_lag_seconds
FROM (SELECT date_trunc('minute', landed_at) AS landed_minute, count(*) AS deliveries FROM log_records GROUP BY ALL)
LEFT JOIN (
    SELECT date_trunc('minute', landed_at) AS landed_minute, count(*) AS landed,
           count(*) FILTER (WHERE lag > 60) AS over_target, quantile_cont(lag, 0.95) AS p95_lag_seconds
    FROM (SELECT landed_at, date_diff('microsecond', event_ts, landed_at) / 1000000.0 AS lag FROM events)
    GROUP BY ALL
) USING (landed_minute)
