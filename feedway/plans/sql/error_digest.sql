-- Failures grouped by their first error line with digit runs replaced by '#'.
SELECT CASE WHEN ERROR_MESSAGE IS NOT NULL THEN
         trim(regexp_replace(regexp_extract(ERROR_MESSAGE, '^([^\r\n]*)', 1), '[0-9]+', '#', 'g'), E' \t\n\r\f\x0B') END AS PATTERN,
       count(*) AS FAILURES, count(DISTINCT ENTITY_ID) AS ENTITIES, min(STARTED_AT) AS FIRST_AT, max(STARTED_AT) AS LAST_AT
FROM run_outcomes WHERE RUNNING_STATUS = 2 GROUP BY 1
