SELECT service, sum(request_count)::BIGINT AS total_requests, sum(error_count)::BIGINT AS total_errors,
       avg(error_rate) AS avg_error_rate
FROM gold GROUP BY service
ORDER BY avg_error_rate DESC, service ASC NULLS LAST
