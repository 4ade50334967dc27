SELECT s.service, s.endpoint, count(*)::BIGINT AS events
FROM silver s JOIN service_catalog c ON c.service = s.service
WHERE s.endpoint IS NULL OR NOT list_contains(c.endpoints, s.endpoint)
GROUP BY s.service, s.endpoint
