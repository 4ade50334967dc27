SELECT * FROM recent ORDER BY error_rate DESC, service ASC NULLS LAST LIMIT 1
