-- Per run: rows, exact-'D' deletes, upserts, NULL modes, distinct keys and repeated rows.
SELECT AUDIT_ID,
       count(*) AS ROWS,
       count(*) FILTER (WHERE ODQ_CHANGEMODE = 'D') AS DELETES,
       count(*) - count(*) FILTER (WHERE ODQ_CHANGEMODE = 'D') AS UPSERTS,
       count(*) FILTER (WHERE ODQ_CHANGEMODE IS NULL) AS NULL_MODE,
       count(DISTINCT (SALES_DOC, ITEM_NO)) AS KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM change_rows d WHERE d.AUDIT_ID = c.AUDIT_ID)) AS REPEATS
FROM change_rows c
GROUP BY AUDIT_ID
