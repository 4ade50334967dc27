SELECT service, band_lower_ms, count(*)::BIGINT AS events
FROM (
    SELECT service,
           CASE WHEN latency_ms IS NULL THEN NULL
                WHEN latency_ms < 0 THEN -1
                WHEN latency_ms >= 2500 THEN 2500 WHEN latency_ms >= 1000 THEN 1000
                WHEN latency_ms >= 500 THEN 500 WHEN latency_ms >= 250 THEN 250
                WHEN latency_ms >= 100 THEN 100 WHEN latency_ms >= 50 THEN 50 ELSE 0 END::BIGINT AS band_lower_ms
    FROM silver
)
GROUP BY ALL
