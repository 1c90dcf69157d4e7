-- Per job run: entity counts, failed and abandoned counts, time span and job status.
SELECT RUN_GUID, max(AUDIT_ID) AS AUDIT_ID, count(*) AS ENTITIES,
       count(*) FILTER (WHERE RUNNING_STATUS = 2) AS FAILED, count(*) FILTER (WHERE RUNNING_STATUS = 1) AS ABANDONED,
       min(STARTED_AT) AS STARTED, max(FINISHED_AT) AS FINISHED,
       CASE WHEN count(*) FILTER (WHERE RUNNING_STATUS IN (1, 2)) = 0 THEN 1 ELSE 2 END AS JOB_STATUS
FROM run_outcomes GROUP BY RUN_GUID
