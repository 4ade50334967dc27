SELECT 'Bronze' AS layer, (SELECT count(*) FROM bronze)::BIGINT AS row_count
UNION ALL SELECT 'Silver', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'Gold', (SELECT count(*) FROM gold)::BIGINT
UNION ALL SELECT 'Serving', (SELECT count(*) FROM gold)::BIGINT
