SELECT 'Worst service right now: ' || service || ' — ' || printf('%.1f', round_even(error_rate * 100, 1))
       || '% error rate, P95 latency '
       || CASE WHEN p95_latency_ms IS NULL THEN 'nan' ELSE printf('%.0f', round_even(p95_latency_ms, 0)) END
       || 'ms' AS summary
FROM (SELECT * FROM recent ORDER BY error_rate DESC, service ASC NULLS LAST LIMIT 1)
