-- Versions whose change time is older than the latest change time of the key's earlier versions.
WITH v AS (SELECT *, CASE WHEN regexp_matches(ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END AS cnt FROM (SELECT DISTINCT * FROM change_rows)),
o AS (SELECT *, row_number() OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY AUDIT_ID ASC, (cnt IS NULL) ASC, cnt ASC, SALES_DOC ASC NULLS FIRST, ITEM_NO ASC NULLS FIRST, MATERIAL ASC NULLS FIRST, PLANT ASC NULLS FIRST, QUANTITY ASC NULLS FIRST, UNIT ASC NULLS FIRST, NET_VALUE ASC NULLS FIRST, CURRENCY ASC NULLS FIRST, CHANGED_ON ASC NULLS FIRST, REJECTED ASC NULLS FIRST, PRIORITY ASC NULLS FIRST, DESCRIPTION ASC NULLS FIRST, ODQ_CHANGEMODE ASC NULLS FIRST, ODQ_ENTITYCNTR ASC NULLS FIRST, __metadata ASC NULLS FIRST) AS VERSION_NO FROM v),
t AS (SELECT *, CASE WHEN regexp_matches(CHANGED_ON, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches(CHANGED_ON, '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim(CHANGED_ON, E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END AS ts FROM o),
p AS (SELECT *, max(ts) OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY VERSION_NO
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS PREVIOUS_MAX FROM t)
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR, ts AS CHANGED_ON, PREVIOUS_MAX,
       CAST(floor(epoch_us(PREVIOUS_MAX - ts) / 1000000) AS BIGINT) AS LAG_SECONDS
FROM p WHERE ts < PREVIOUS_MAX
