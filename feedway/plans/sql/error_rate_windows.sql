-- Records and distinct runs per level in ten-minute windows of log time.
WITH r AS (SELECT CASE WHEN regexp_matches((LINE->>'$.timestamp'), '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches((LINE->>'$.timestamp'), '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim((LINE->>'$.timestamp'), E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END AS t, LINE->>'$.level' AS LEVEL, LINE->>'$.Guid' AS GUID
           FROM log_lines WHERE json_valid(LINE) AND json_type(LINE) = 'OBJECT')
SELECT time_bucket(INTERVAL 10 MINUTE, t) AS WINDOW_START, time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE AS WINDOW_END,
       LEVEL, count(*) AS RECORDS, count(DISTINCT GUID) AS RUNS
FROM r WHERE t IS NOT NULL GROUP BY 1, 2, 3
