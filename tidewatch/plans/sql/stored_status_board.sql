SELECT service, requests, errors, error_rate, p95_latency_ms,
       service IS NOT DISTINCT FROM (SELECT service FROM recent ORDER BY error_rate DESC NULLS LAST, service LIMIT 1)
           AND requests IS NOT NULL AS worst,
       coalesce(incidents, 0) AS incidents, last_incident_start, last_incident_end
FROM (SELECT DISTINCT service FROM gold) known
LEFT JOIN (SELECT service AS recent_service, * EXCLUDE (service) FROM recent) r ON known.service IS NOT DISTINCT FROM recent_service
LEFT JOIN (
    SELECT service AS incident_service, count(*) AS incidents, max(incident_start) AS last_incident_start,
           arg_max(incident_end, incident_start) AS last_incident_end
    FROM incidents GROUP BY ALL
) i ON known.service = incident_service
