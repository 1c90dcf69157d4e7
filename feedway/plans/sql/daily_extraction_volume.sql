-- Runs, successful runs and rows landed by successful runs per entity and start day.
SELECT ENTITY_ID, CAST(STARTED_AT AS DATE) AS DAY, count(*) AS RUNS,
       count(*) FILTER (WHERE RUNNING_STATUS = 0) AS OK_RUNS,
       coalesce(sum(coalesce(ROWS_LANDED, 0)) FILTER (WHERE RUNNING_STATUS = 0), 0) AS ROWS_LANDED
FROM run_outcomes GROUP BY 1, 2
