SELECT service, dependency, message, errors, share
FROM (
    SELECT *, row_number() OVER (PARTITION BY service
                                 ORDER BY share DESC, dependency ASC NULLS LAST, message ASC NULLS LAST) AS r
    FROM (
        SELECT service, dependency, message, count(*)::BIGINT AS errors,
               count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY service) AS share
        FROM recent_events WHERE status_code >= 500
        GROUP BY service, dependency, message
    )
    WHERE dependency IS NOT NULL
)
WHERE r = 1
