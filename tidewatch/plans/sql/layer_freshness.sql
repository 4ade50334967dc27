SELECT layer, date_diff('second', date_trunc('second', newest),
                        date_trunc('second', (SELECT max(landed_at) FROM log_records)))::BIGINT AS seconds_behind
FROM (
    SELECT 'Bronze' AS layer, (SELECT max(landed_at) FROM bronze) AS newest
    UNION ALL SELECT 'Silver', (SELECT max(landed_at) FROM silver)
    UNION ALL SELECT 'Gold', (SELECT max(minute_bucket) FROM gold)
    UNION ALL SELECT 'Serving', (SELECT max(minute_bucket) FROM gold)
)
