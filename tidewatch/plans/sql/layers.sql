-- The layers as plain SQL over the log_records table: landing check, typing,
-- heartbeat filter, latest-copy dedup, per-minute health and the recent window.
classified AS (
    SELECT raw_payload, landed_at, channel, offset_token,
           CASE WHEN raw_payload IS NULL OR trim(raw_payload) = '' THEN false
                WHEN NOT json_valid(raw_payload) THEN false
                WHEN json_type(raw_payload) <> 'OBJECT' THEN false
                ELSE len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload))) END AS landable
    FROM log_records
),
bronze AS (
    SELECT raw_payload AS p, landed_at, channel, offset_token FROM classified WHERE landable
),
typed_text AS (
    SELECT json_extract_string(p, '$.event_id') AS event_id,
           json_extract_string(p, '$.event_ts') AS ts_text,
           json_type(p, '$.event_ts') AS ts_type,
           json_extract_string(p, '$.service') AS service,
           json_extract_string(p, '$.level') AS log_level,
           json_extract_string(p, '$.status_code') AS status_text,
           json_extract_string(p, '$.latency_ms') AS latency_text,
           json_extract_string(p, '$.endpoint') AS endpoint,
           json_extract_string(p, '$.region') AS region,
           json_extract_string(p, '$.trace_id') AS trace_id,
           json_extract_string(p, '$.dependency') AS dependency,
           json_extract_string(p, '$.message') AS message,
           landed_at
    FROM bronze
),
events AS (
    SELECT event_id,
           CASE WHEN ts_type IS DISTINCT FROM 'VARCHAR'
                  OR NOT regexp_matches(ts_text, '^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d+)?)?)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)?\s*$')
                THEN NULL
                WHEN regexp_matches(ts_text, '\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)\s*$')
                THEN try_cast(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE try_cast(ts_text AS TIMESTAMP) END AS event_ts,
           service, log_level,
           try_cast(try_cast(status_text AS DECIMAL(38, 0)) AS BIGINT) AS status_code,
           try_cast(try_cast(latency_text AS DECIMAL(38, 0)) AS BIGINT) AS latency_ms,
           endpoint, region, trace_id, dependency, message, landed_at
    FROM typed_text
),
typed AS (
    SELECT * FROM events WHERE log_level <> 'HEARTBEAT'
),
silver AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY landed_at DESC, event_ts DESC NULLS LAST, service DESC NULLS LAST,
                     log_level DESC NULLS LAST, status_code DESC NULLS LAST, latency_ms DESC NULLS LAST,
                     endpoint DESC NULLS LAST, region DESC NULLS LAST, trace_id DESC NULLS LAST,
                     dependency DESC NULLS LAST, message DESC NULLS LAST) AS rn
        FROM typed
    ) WHERE rn = 1
),
gold AS (
    SELECT service, date_trunc('minute', event_ts) AS minute_bucket,
           count(*)::BIGINT AS request_count,
           count(*) FILTER (WHERE status_code >= 500)::BIGINT AS error_count,
           count(*) FILTER (WHERE status_code >= 500)::DOUBLE / count(*) AS error_rate,
           quantile_cont(latency_ms, 0.95) AS p95_latency_ms
    FROM silver
    GROUP BY ALL
),
recent AS (
    SELECT service, sum(request_count)::BIGINT AS requests, sum(error_count)::BIGINT AS errors,
           CASE WHEN sum(request_count) = 0 THEN 0.0
                ELSE sum(error_count)::DOUBLE / sum(request_count) END AS error_rate,
           max(p95_latency_ms) AS p95_latency_ms
    FROM gold
    WHERE minute_bucket >= (SELECT max(event_ts) FROM silver) - INTERVAL 5 MINUTE
    GROUP BY service
),
recent_events AS (
    SELECT * FROM silver
    WHERE date_trunc('minute', event_ts) >= (SELECT max(event_ts) FROM silver) - INTERVAL 5 MINUTE
),
incidents AS (
    SELECT service, min(minute_bucket) AS incident_start,
           min(minute_bucket) + count(*) * INTERVAL 1 MINUTE AS incident_end, count(*)::BIGINT AS minutes
    FROM (
        SELECT service, minute_bucket,
               minute_bucket - (row_number() OVER (PARTITION BY service ORDER BY minute_bucket)) * INTERVAL 1 MINUTE
                   AS island
        FROM gold
        WHERE service IS NOT NULL AND minute_bucket IS NOT NULL
          AND request_count >= 1 AND (error_rate >= 0.5 OR COALESCE(p95_latency_ms >= 1000, false))
    )
    GROUP BY service, island
)
