-- The ten keys with the most changes, their share of all rows and their distinct runs.
WITH k AS (
  SELECT SALES_DOC, ITEM_NO, count(*) AS CHANGES, count(DISTINCT AUDIT_ID) AS RUNS
  FROM change_rows GROUP BY SALES_DOC, ITEM_NO
)
SELECT CAST(row_number() OVER (ORDER BY CHANGES DESC, SALES_DOC ASC NULLS FIRST, ITEM_NO ASC NULLS FIRST) AS INTEGER) AS RANK,
       SALES_DOC, ITEM_NO, CHANGES, CHANGES / (SELECT count(*) FROM change_rows) AS SHARE, RUNS
FROM k
ORDER BY CHANGES DESC, SALES_DOC ASC NULLS FIRST, ITEM_NO ASC NULLS FIRST
LIMIT 10
