-- Per typed column: non-NULL texts, texts whose cast fails, distinct failed texts.
SELECT 'QUANTITY' AS COLUMN_NAME, 'decimal(38,10)' AS SPARK_TYPE, count(QUANTITY) AS TEXT_VALUES,
       count(*) FILTER (WHERE QUANTITY IS NOT NULL AND (CASE WHEN regexp_matches(QUANTITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(QUANTITY, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED,
       count(DISTINCT QUANTITY) FILTER (WHERE QUANTITY IS NOT NULL AND (CASE WHEN regexp_matches(QUANTITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(QUANTITY, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED_DISTINCT FROM change_rows
UNION ALL
SELECT 'NET_VALUE' AS COLUMN_NAME, 'decimal(38,10)' AS SPARK_TYPE, count(NET_VALUE) AS TEXT_VALUES,
       count(*) FILTER (WHERE NET_VALUE IS NOT NULL AND (CASE WHEN regexp_matches(NET_VALUE, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(NET_VALUE, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED,
       count(DISTINCT NET_VALUE) FILTER (WHERE NET_VALUE IS NOT NULL AND (CASE WHEN regexp_matches(NET_VALUE, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(NET_VALUE, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED_DISTINCT FROM change_rows
UNION ALL
SELECT 'ODQ_ENTITYCNTR' AS COLUMN_NAME, 'decimal(38,10)' AS SPARK_TYPE, count(ODQ_ENTITYCNTR) AS TEXT_VALUES,
       count(*) FILTER (WHERE ODQ_ENTITYCNTR IS NOT NULL AND (CASE WHEN regexp_matches(ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED,
       count(DISTINCT ODQ_ENTITYCNTR) FILTER (WHERE ODQ_ENTITYCNTR IS NOT NULL AND (CASE WHEN regexp_matches(ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END) IS NULL) AS FAILED_DISTINCT FROM change_rows
UNION ALL
SELECT 'PRIORITY' AS COLUMN_NAME, 'decimal(38,0)' AS SPARK_TYPE, count(PRIORITY) AS TEXT_VALUES,
       count(*) FILTER (WHERE PRIORITY IS NOT NULL AND (CASE WHEN regexp_matches(PRIORITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(PRIORITY, E' \t\n\r') AS DECIMAL(38,0)) END) IS NULL) AS FAILED,
       count(DISTINCT PRIORITY) FILTER (WHERE PRIORITY IS NOT NULL AND (CASE WHEN regexp_matches(PRIORITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(PRIORITY, E' \t\n\r') AS DECIMAL(38,0)) END) IS NULL) AS FAILED_DISTINCT FROM change_rows
UNION ALL
SELECT 'CHANGED_ON' AS COLUMN_NAME, 'timestamp_ntz' AS SPARK_TYPE, count(CHANGED_ON) AS TEXT_VALUES,
       count(*) FILTER (WHERE CHANGED_ON IS NOT NULL AND (CASE WHEN regexp_matches(CHANGED_ON, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches(CHANGED_ON, '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END) IS NULL) AS FAILED,
       count(DISTINCT CHANGED_ON) FILTER (WHERE CHANGED_ON IS NOT NULL AND (CASE WHEN regexp_matches(CHANGED_ON, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches(CHANGED_ON, '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END) IS NULL) AS FAILED_DISTINCT FROM change_rows
UNION ALL
SELECT 'REJECTED' AS COLUMN_NAME, 'boolean' AS SPARK_TYPE, count(REJECTED) AS TEXT_VALUES,
       count(*) FILTER (WHERE REJECTED IS NOT NULL AND (CASE WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('false','f','no','n','0') THEN FALSE END) IS NULL) AS FAILED,
       count(DISTINCT REJECTED) FILTER (WHERE REJECTED IS NOT NULL AND (CASE WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('false','f','no','n','0') THEN FALSE END) IS NULL) AS FAILED_DISTINCT FROM change_rows
