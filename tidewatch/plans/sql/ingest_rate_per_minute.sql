SELECT channel, date_trunc('minute', landed_at) AS landed_minute, count(*)::BIGINT AS records,
       count(DISTINCT offset_token)::BIGINT AS distinct_offsets
FROM log_records GROUP BY ALL
