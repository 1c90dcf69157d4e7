-- Runs after the median run are pending, in apply order; replica rows already carrying each run.
WITH runs AS (SELECT AUDIT_ID, count(*) AS ROWS FROM change_rows GROUP BY AUDIT_ID),
     w AS (SELECT AUDIT_ID AS W FROM (SELECT AUDIT_ID, row_number() OVER (ORDER BY AUDIT_ID) AS i,
                                             count(*) OVER () AS n FROM runs) WHERE i = CAST(ceil(n / 2.0) AS BIGINT)),
     stale AS (SELECT AUDIT_ID, count(*) AS STALE_ROWS FROM replica_rows GROUP BY AUDIT_ID)
SELECT r.AUDIT_ID, r.ROWS,
       CASE WHEN r.AUDIT_ID > w.W THEN 'pending' ELSE 'covered' END AS STATE,
       CASE WHEN r.AUDIT_ID > w.W THEN CAST(row_number() OVER (PARTITION BY r.AUDIT_ID > w.W ORDER BY r.AUDIT_ID) AS INTEGER) END AS APPLY_ORDER,
       coalesce(s.STALE_ROWS, 0) AS STALE_ROWS
FROM runs r, w LEFT JOIN stale s ON s.AUDIT_ID = r.AUDIT_ID
