-- The replica after merging the latest change per key: deletes, overwrites and inserts.
WITH c AS (SELECT *, CASE WHEN regexp_matches(ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END AS cnt FROM change_rows ),
r AS (SELECT *, row_number() OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY AUDIT_ID DESC, (cnt IS NULL) DESC, cnt DESC, SALES_DOC DESC NULLS LAST, ITEM_NO DESC NULLS LAST, MATERIAL DESC NULLS LAST, PLANT DESC NULLS LAST, QUANTITY DESC NULLS LAST, UNIT DESC NULLS LAST, NET_VALUE DESC NULLS LAST, CURRENCY DESC NULLS LAST, CHANGED_ON DESC NULLS LAST, REJECTED DESC NULLS LAST, PRIORITY DESC NULLS LAST, DESCRIPTION DESC NULLS LAST, ODQ_CHANGEMODE DESC NULLS LAST, ODQ_ENTITYCNTR DESC NULLS LAST, __metadata DESC NULLS LAST) AS rn FROM c),
w AS (SELECT w.SALES_DOC, w.ITEM_NO, w.MATERIAL, w.PLANT, CASE WHEN regexp_matches(w.QUANTITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(w.QUANTITY, E' \t\n\r') AS DECIMAL(38,10)) END AS QUANTITY, w.UNIT, CASE WHEN regexp_matches(w.NET_VALUE, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(w.NET_VALUE, E' \t\n\r') AS DECIMAL(38,10)) END AS NET_VALUE, w.CURRENCY, CASE WHEN regexp_matches(w.CHANGED_ON, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim(w.CHANGED_ON, E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim(w.CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim(w.CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim(w.CHANGED_ON, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches(w.CHANGED_ON, '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim(w.CHANGED_ON, E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END AS CHANGED_ON, CASE WHEN lower(trim(w.REJECTED, E' \t\n\r')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(w.REJECTED, E' \t\n\r')) IN ('false','f','no','n','0') THEN FALSE END AS REJECTED, CASE WHEN regexp_matches(w.PRIORITY, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(w.PRIORITY, E' \t\n\r') AS DECIMAL(38,0)) END AS PRIORITY, w.DESCRIPTION, w.ODQ_CHANGEMODE, CASE WHEN regexp_matches(w.ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(w.ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END AS ODQ_ENTITYCNTR, w.AUDIT_ID, coalesce(w.ODQ_CHANGEMODE = 'D', FALSE) AS del FROM r w WHERE rn = 1)
SELECT r.SALES_DOC, r.ITEM_NO, r.MATERIAL, r.PLANT, r.QUANTITY, r.UNIT, r.NET_VALUE, r.CURRENCY, r.CHANGED_ON, r.REJECTED, r.PRIORITY, r.DESCRIPTION, r.ODQ_CHANGEMODE, r.ODQ_ENTITYCNTR, r.AUDIT_ID FROM replica_rows r
WHERE r.SALES_DOC IS NULL OR r.ITEM_NO IS NULL
   OR NOT EXISTS (SELECT 1 FROM w WHERE w.SALES_DOC = r.SALES_DOC AND w.ITEM_NO = r.ITEM_NO)
UNION ALL
SELECT w.SALES_DOC, w.ITEM_NO, w.MATERIAL, w.PLANT, w.QUANTITY, w.UNIT, w.NET_VALUE, w.CURRENCY, w.CHANGED_ON, w.REJECTED, w.PRIORITY, w.DESCRIPTION, w.ODQ_CHANGEMODE, w.ODQ_ENTITYCNTR, w.AUDIT_ID FROM replica_rows r
JOIN w ON w.SALES_DOC = r.SALES_DOC AND w.ITEM_NO = r.ITEM_NO WHERE NOT w.del
UNION ALL
SELECT w.SALES_DOC, w.ITEM_NO, w.MATERIAL, w.PLANT, w.QUANTITY, w.UNIT, w.NET_VALUE, w.CURRENCY, w.CHANGED_ON, w.REJECTED, w.PRIORITY, w.DESCRIPTION, w.ODQ_CHANGEMODE, w.ODQ_ENTITYCNTR, w.AUDIT_ID FROM w
WHERE NOT w.del AND (w.SALES_DOC IS NULL OR w.ITEM_NO IS NULL
   OR NOT EXISTS (SELECT 1 FROM replica_rows r WHERE r.SALES_DOC = w.SALES_DOC AND r.ITEM_NO = w.ITEM_NO))
