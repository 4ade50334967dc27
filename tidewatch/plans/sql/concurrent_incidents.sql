SELECT a.service AS service_a, a.incident_start AS start_a, b.service AS service_b, b.incident_start AS start_b,
       (date_diff('minute', greatest(a.incident_start, b.incident_start), least(a.incident_end, b.incident_end)))::BIGINT
           AS overlap_minutes
FROM incidents a
JOIN incidents b ON a.service < b.service
                AND greatest(a.incident_start, b.incident_start) < least(a.incident_end, b.incident_end)
