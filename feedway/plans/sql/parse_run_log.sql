-- Log lines that are one JSON object, as typed records.
SELECT LOG_FILE, LINE_NO,
       CASE WHEN json_type(LINE, '$.Id') IN ('BIGINT', 'UBIGINT') THEN CAST(LINE->>'$.Id' AS BIGINT) END AS ID,
       LINE->>'$.AuditID' AS AUDIT_ID, LINE->>'$.Guid' AS GUID, LINE->>'$.JobName' AS JOB_NAME,
       LINE->>'$.JobScheduler' AS JOB_SCHEDULER, LINE->>'$.level' AS LEVEL, LINE->>'$.message' AS MESSAGE,
       CASE WHEN regexp_matches((LINE->>'$.timestamp'), '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches((LINE->>'$.timestamp'), '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END AS TS,
       CASE WHEN json_type(LINE, '$.context') IS NOT NULL AND json_type(LINE, '$.context') <> 'NULL'
            THEN CAST(json(LINE->'$.context') AS VARCHAR) END AS CONTEXT
FROM log_lines WHERE json_valid(LINE) AND json_type(LINE) = 'OBJECT'
