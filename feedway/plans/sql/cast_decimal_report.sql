-- NET_VALUE read as decimal(38,10), rounded half away from zero; other text NULL.
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR, CASE WHEN regexp_matches(NET_VALUE, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(NET_VALUE, E' \t\n\r') AS DECIMAL(38,10)) END AS NET_VALUE_DEC FROM change_rows
