SELECT c.service, c.team, c.tier,
       (SELECT max(g.minute_bucket) FROM gold g WHERE g.service = c.service) AS last_seen_bucket
FROM service_catalog c
WHERE (c.retired_at IS NULL OR c.retired_at > (SELECT max(event_ts) FROM silver))
  AND NOT EXISTS (SELECT 1 FROM gold g WHERE g.service = c.service
                  AND g.minute_bucket >= (SELECT max(event_ts) FROM silver) - INTERVAL 5 MINUTE)
