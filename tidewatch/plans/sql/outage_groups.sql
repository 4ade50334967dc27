SELECT * FROM (
    WITH RECURSIVE named AS (
        SELECT DISTINCT i.service, i.incident_start, i.incident_end, s.dependency
        FROM incidents i
        JOIN silver s ON s.service = i.service AND s.event_ts >= i.incident_start AND s.event_ts < i.incident_end
        WHERE s.status_code >= 500 AND s.dependency IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.service, a.incident_start, b.service AS other, b.incident_start AS other_start
        FROM named a JOIN named b ON a.dependency = b.dependency
             AND a.incident_start <= b.incident_end AND b.incident_start <= a.incident_end
    ),
    reached AS (
        SELECT service, incident_start, service AS other, incident_start AS other_start FROM incidents
        UNION
        SELECT r.service, r.incident_start, l.other, l.other_start
        FROM reached r JOIN links l ON l.service = r.other AND l.incident_start = r.other_start
    ),
    grouped AS (
        SELECT service, incident_start, min({'at': other_start, 'service': other}) AS outage
        FROM reached GROUP BY ALL
    ),
    impact AS (
        SELECT i.service, i.incident_start, count(*) AS requests, count(*) FILTER (WHERE s.status_code >= 500) AS errors
        FROM incidents i
        JOIN silver s ON s.service = i.service AND s.event_ts >= i.incident_start AND s.event_ts < i.incident_end
        GROUP BY ALL
    ),
    services AS (
        SELECT outage, service, min(incident_start) AS start, max(incident_end) AS ends, count(*) AS incidents,
               sum(requests) AS requests, sum(errors) AS errors
        FROM grouped JOIN incidents USING (service, incident_start) JOIN impact USING (service, incident_start)
        GROUP BY ALL
    )
    SELECT min(start) AS outage_start, first(service ORDER BY start, service) AS first_service, max(ends) AS outage_end,
           list(service ORDER BY start, service) AS services, sum(incidents)::BIGINT AS incidents,
           coalesce((SELECT list(DISTINCT n.dependency ORDER BY n.dependency)
                     FROM named n JOIN grouped g USING (service, incident_start) WHERE g.outage = services.outage), []) AS dependencies,
           sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors
    FROM services GROUP BY outage
)
