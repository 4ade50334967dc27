SELECT channel, count(*)::BIGINT AS records, count(*) FILTER (WHERE NOT landable)::BIGINT AS rejected,
       count(*) FILTER (WHERE landable)::BIGINT AS landed, max(CASE WHEN landable THEN offset_token END) AS last_offset
FROM classified GROUP BY channel
