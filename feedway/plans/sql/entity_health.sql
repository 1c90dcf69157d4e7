-- Per (entity, instance): run counts by status, last success, failures since it, last status, rows landed.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY ENTITY_ID, SOURCE_INSTANCE ORDER BY STARTED_AT, OUTCOME_ID) AS seq
           FROM run_outcomes),
last_ok AS (SELECT ENTITY_ID, SOURCE_INSTANCE, max(seq) AS s FROM o WHERE RUNNING_STATUS = 0 GROUP BY ALL)
SELECT o.ENTITY_ID, o.SOURCE_INSTANCE, count(*) AS RUNS,
       count(*) FILTER (WHERE RUNNING_STATUS = 0) AS SUCCESSES,
       count(*) FILTER (WHERE RUNNING_STATUS = 2) AS FAILURES,
       count(*) FILTER (WHERE RUNNING_STATUS = 1) AS ABANDONED,
       max(FINISHED_AT) FILTER (WHERE seq = l.s) AS LAST_SUCCESS_AT,
       count(*) FILTER (WHERE RUNNING_STATUS = 2 AND (l.s IS NULL OR seq > l.s)) AS FAILURE_STREAK,
       max(RUNNING_STATUS) FILTER (WHERE seq = (SELECT max(seq) FROM o o2 WHERE o2.ENTITY_ID = o.ENTITY_ID AND o2.SOURCE_INSTANCE = o.SOURCE_INSTANCE)) AS LAST_STATUS,
       coalesce(sum(coalesce(ROWS_LANDED, 0)) FILTER (WHERE RUNNING_STATUS = 0), 0) AS ROWS_LANDED
FROM o LEFT JOIN last_ok l ON l.ENTITY_ID = o.ENTITY_ID AND l.SOURCE_INSTANCE = o.SOURCE_INSTANCE
GROUP BY o.ENTITY_ID, o.SOURCE_INSTANCE
