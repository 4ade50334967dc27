SELECT service, rank, event_id, latency_ms, event_ts, endpoint
FROM (
    SELECT *, (row_number() OVER (PARTITION BY service
                                  ORDER BY latency_ms DESC, event_ts DESC NULLS LAST, event_id ASC NULLS LAST))::INTEGER AS rank
    FROM silver WHERE latency_ms IS NOT NULL AND service IS NOT NULL
)
WHERE rank <= 5
