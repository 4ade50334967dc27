SELECT channel, previous + 1 AS gap_start, offset_token - 1 AS gap_end, offset_token - previous - 1 AS missing
FROM (
    SELECT channel, offset_token, lag(offset_token) OVER (PARTITION BY channel ORDER BY offset_token) AS previous
    FROM (SELECT DISTINCT channel, offset_token FROM log_records WHERE offset_token IS NOT NULL)
)
WHERE offset_token - previous > 1
