SELECT o.channel, min(o.offset_token) AS first_offset,
       COALESCE(min(g.gap_start) - 1, max(o.offset_token)) AS contiguous_through,
       max(o.offset_token) AS max_offset, count(DISTINCT o.offset_token)::BIGINT AS distinct_offsets
FROM log_records o
LEFT JOIN (
    SELECT channel, previous + 1 AS gap_start
    FROM (SELECT channel, offset_token, lag(offset_token) OVER (PARTITION BY channel ORDER BY offset_token) AS previous
          FROM (SELECT DISTINCT channel, offset_token FROM log_records))
    WHERE offset_token - previous > 1
) g ON g.channel = o.channel
GROUP BY o.channel
