SELECT i.service, i.incident_start,
       i.service || ' degraded from ' || strftime(i.incident_start, '%Y-%m-%d %H:%M') || ' to '
       || strftime(i.incident_end, '%Y-%m-%d %H:%M') || ' UTC: ' || h.errors || ' of ' || h.requests
       || ' requests failed. Suspected cause: '
       || COALESCE(c.dependency || COALESCE(' (' || c.message || ')', ''), 'unknown') || '.' AS summary
FROM incidents i
JOIN (SELECT i.service, i.incident_start, count(*) AS requests, count(*) FILTER (WHERE status_code >= 500) AS errors
      FROM incidents i JOIN silver s ON s.service = i.service AND event_ts >= incident_start AND event_ts < incident_end
      GROUP BY ALL) h ON h.service = i.service AND h.incident_start = i.incident_start
LEFT JOIN (SELECT i.service, i.incident_start, dependency, message, row_number() OVER (
             PARTITION BY i.service, i.incident_start ORDER BY count(*) DESC, dependency, message NULLS LAST) AS place
      FROM incidents i JOIN silver s ON s.service = i.service AND event_ts >= incident_start AND event_ts < incident_end
      WHERE status_code >= 500 AND dependency IS NOT NULL
      GROUP BY i.service, i.incident_start, dependency, message) c
  ON c.service = i.service AND c.incident_start = i.incident_start AND c.place = 1
