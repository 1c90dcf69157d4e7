-- Per log run (Guid): distinct (Guid, Id) records, ERROR records, status and error ids in numeric order.
WITH r AS (
  SELECT DISTINCT ON (g, i) g, i, lvl, aud FROM (
    SELECT LINE->>'$.Guid' AS g,
           CASE WHEN json_type(LINE, '$.Id') IN ('UBIGINT', 'BIGINT') THEN CAST(LINE->>'$.Id' AS BIGINT) END AS i,
           LINE->>'$.level' AS lvl, LINE->>'$.AuditID' AS aud, LOG_FILE, LINE_NO
    FROM log_lines WHERE json_valid(LINE) AND json_type(LINE) = 'OBJECT' AND json_type(LINE, '$.Guid') = 'VARCHAR')
  ORDER BY g, i, LOG_FILE, LINE_NO)
SELECT g AS GUID, max(aud) AS AUDIT_ID, count(*) AS RECORD_COUNT,
       count(*) FILTER (WHERE lvl = 'ERROR') AS ERROR_COUNT,
       CASE WHEN count(*) FILTER (WHERE lvl = 'ERROR') = 0 THEN 1 ELSE 2 END AS JOB_STATUS,
       CASE WHEN count(*) FILTER (WHERE lvl = 'ERROR') = 0 THEN 'No errors'
            ELSE string_agg(CAST(i AS VARCHAR), ',' ORDER BY i) FILTER (WHERE lvl = 'ERROR') END AS ERROR_IDS
FROM r GROUP BY g
