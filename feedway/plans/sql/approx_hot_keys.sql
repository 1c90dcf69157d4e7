-- Keys holding at least 1% of all change rows, with their row counts.
SELECT SALES_DOC, ITEM_NO, count(*) AS CHANGES_APPROX FROM change_rows GROUP BY SALES_DOC, ITEM_NO
HAVING count(*) >= 0.01 * (SELECT count(*) FROM change_rows)
