SELECT service, count(*)::BIGINT AS incidents, sum(minutes)::BIGINT AS degraded_minutes,
       max(minutes)::BIGINT AS longest_minutes, min(incident_start) AS first_start, max(incident_end) AS last_end
FROM incidents GROUP BY service
