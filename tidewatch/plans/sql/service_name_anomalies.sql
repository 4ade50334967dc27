SELECT s.service, s.events, min(c.service) AS canonical
FROM (SELECT service, count(*)::BIGINT AS events FROM silver GROUP BY service) s
LEFT JOIN service_catalog c ON lower(c.service) = lower(regexp_replace(s.service, '^\s+|\s+$', '', 'g'))
WHERE s.service IS NULL OR s.service NOT IN (SELECT service FROM service_catalog)
GROUP BY s.service, s.events
