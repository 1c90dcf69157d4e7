-- Each key's distinct versions in merge order, the next version's run, delete and current flags.
WITH v AS (SELECT *, CASE WHEN regexp_matches(ODQ_ENTITYCNTR, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DECIMAL(38,10)) END AS cnt FROM (SELECT DISTINCT * FROM change_rows)),
o AS (SELECT *, row_number() OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY AUDIT_ID ASC, (cnt IS NULL) ASC, cnt ASC, SALES_DOC ASC NULLS FIRST, ITEM_NO ASC NULLS FIRST, MATERIAL ASC NULLS FIRST, PLANT ASC NULLS FIRST, QUANTITY ASC NULLS FIRST, UNIT ASC NULLS FIRST, NET_VALUE ASC NULLS FIRST, CURRENCY ASC NULLS FIRST, CHANGED_ON ASC NULLS FIRST, REJECTED ASC NULLS FIRST, PRIORITY ASC NULLS FIRST, DESCRIPTION ASC NULLS FIRST, ODQ_CHANGEMODE ASC NULLS FIRST, ODQ_ENTITYCNTR ASC NULLS FIRST, __metadata ASC NULLS FIRST) AS VERSION_NO FROM v)
SELECT SALES_DOC, ITEM_NO, CAST(VERSION_NO AS INTEGER) AS VERSION_NO, AUDIT_ID, ODQ_ENTITYCNTR, ODQ_CHANGEMODE,
       CHANGED_ON, NET_VALUE,
       lead(AUDIT_ID) OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY VERSION_NO) AS NEXT_AUDIT_ID,
       coalesce(ODQ_CHANGEMODE = 'D', FALSE) AS IS_DELETE,
       lead(AUDIT_ID) OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY VERSION_NO) IS NULL
         AND NOT coalesce(ODQ_CHANGEMODE = 'D', FALSE) AS IS_CURRENT
FROM o
