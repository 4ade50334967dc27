SELECT channel, sum(n)::BIGINT AS deliveries, count(*)::BIGINT AS distinct_ids,
       (count(*) FILTER (WHERE n >= 2))::BIGINT AS redelivered_ids,
       COALESCE(max(span) FILTER (WHERE n >= 2), 0.0) AS max_redelivery_seconds
FROM (
    SELECT channel, json_extract_string(p, '$.event_id') AS event_id, count(*) AS n,
           date_diff('microsecond', min(landed_at), max(landed_at)) / 1000000.0 AS span
    FROM bronze
    WHERE json_type(p, '$.event_id') = 'VARCHAR'
    GROUP BY ALL
)
GROUP BY channel
