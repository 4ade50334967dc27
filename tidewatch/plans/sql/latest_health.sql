SELECT * FROM gold ORDER BY minute_bucket DESC NULLS LAST, service ASC NULLS LAST LIMIT 10
