SELECT service, pooled_error_rate, avg_error_rate, avg_error_rate - pooled_error_rate AS difference
FROM (
    SELECT service,
           CASE WHEN sum(request_count) = 0 THEN 0.0
                ELSE sum(error_count)::DOUBLE / sum(request_count) END AS pooled_error_rate,
           avg(error_rate) AS avg_error_rate
    FROM gold GROUP BY service
)
