SELECT service, status_code, events, events::DOUBLE / sum(events) OVER (PARTITION BY service) AS share
FROM (SELECT service, status_code, count(*)::BIGINT AS events FROM silver GROUP BY ALL)
