SELECT from_service, service AS to_service, count(*)::BIGINT AS hops, count(DISTINCT trace_id)::BIGINT AS traces,
       count(*) FILTER (WHERE status_code >= 500)::BIGINT AS failed_hops,
       quantile_cont(date_diff('microsecond', before, event_ts) / 1000.0, 0.5) AS median_gap_ms
FROM (SELECT *, lag(service) OVER w AS from_service, lag(event_ts) OVER w AS before
      FROM silver WHERE trace_id IS NOT NULL AND service IS NOT NULL AND event_ts IS NOT NULL
      WINDOW w AS (PARTITION BY trace_id ORDER BY event_ts, event_id NULLS LAST))
WHERE from_service <> service
GROUP BY ALL
