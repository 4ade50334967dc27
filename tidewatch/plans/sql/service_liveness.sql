SELECT service, last_heartbeat_at, last_request_at,
       date_diff('second', date_trunc('second', greatest(last_heartbeat_at, last_request_at)),
                 date_trunc('second', (SELECT max(landed_at) FROM log_records)))::BIGINT AS quiet_seconds
FROM (
    SELECT json_extract_string(p, '$.service') AS service,
           max(landed_at) FILTER (WHERE COALESCE(json_extract_string(p, '$.level') = 'HEARTBEAT', false))
               AS last_heartbeat_at,
           max(landed_at) FILTER (WHERE NOT COALESCE(json_extract_string(p, '$.level') = 'HEARTBEAT', false))
               AS last_request_at
    FROM bronze
    WHERE json_type(p, '$.service') = 'VARCHAR'
    GROUP BY 1
)
