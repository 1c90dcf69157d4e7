-- Constraint violations of the sales replica: required key columns and duplicate complete keys.
SELECT 'not_null:SALES_DOC' AS CONSTRAINT_NAME, count(*) FILTER (WHERE SALES_DOC IS NULL) AS VIOLATIONS FROM replica_rows
UNION ALL SELECT 'not_null:ITEM_NO', count(*) FILTER (WHERE ITEM_NO IS NULL) FROM replica_rows
UNION ALL SELECT 'primary_key', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM replica_rows WHERE SALES_DOC IS NOT NULL AND ITEM_NO IS NOT NULL
  GROUP BY SALES_DOC, ITEM_NO HAVING count(*) > 1)
