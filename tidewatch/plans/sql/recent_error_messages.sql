SELECT service, rank, message, errors, first_seen, last_seen
FROM (
    SELECT *, (row_number() OVER (PARTITION BY service ORDER BY errors DESC, message ASC NULLS LAST))::INTEGER AS rank
    FROM (
        SELECT service, message, count(*)::BIGINT AS errors, min(event_ts) AS first_seen, max(event_ts) AS last_seen
        FROM recent_events WHERE status_code >= 500 GROUP BY ALL
    )
)
WHERE rank <= 3
