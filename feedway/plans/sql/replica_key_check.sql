-- Replica keys with a NULL part or more than one row, and whether those rows differ.
SELECT SALES_DOC, ITEM_NO, count(*) AS ROWS,
       CASE WHEN SALES_DOC IS NULL OR ITEM_NO IS NULL THEN 'null_key' ELSE 'duplicate' END AS ISSUE,
       count(DISTINCT (MATERIAL, PLANT, QUANTITY, UNIT, NET_VALUE, CURRENCY, CHANGED_ON, REJECTED, PRIORITY,
                       DESCRIPTION, ODQ_CHANGEMODE, ODQ_ENTITYCNTR, AUDIT_ID)) > 1 AS DIFFERENT
FROM replica_rows
GROUP BY SALES_DOC, ITEM_NO
HAVING SALES_DOC IS NULL OR ITEM_NO IS NULL OR count(*) > 1
