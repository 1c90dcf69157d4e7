-- Control rows with their latest non-abandoned outcome applied and the last saved delta link.
WITH applied AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ENTITY_ID, SOURCE_INSTANCE
                                              ORDER BY FINISHED_AT DESC NULLS LAST, OUTCOME_ID DESC) AS rn
                 FROM run_outcomes WHERE RUNNING_STATUS IN (0, 2)) WHERE rn = 1),
link AS (
  SELECT * FROM (SELECT ENTITY_ID, SOURCE_INSTANCE, DELTA_URL, row_number() OVER (PARTITION BY ENTITY_ID, SOURCE_INSTANCE
                                              ORDER BY FINISHED_AT DESC NULLS LAST, OUTCOME_ID DESC) AS rn
                 FROM run_outcomes WHERE RUNNING_STATUS = 0 AND trim(DELTA_URL, E' \t\n\r') <> '') WHERE rn = 1)
SELECT f.ENTITY_ID, f.SOURCE_INSTANCE,
       CASE WHEN a.OUTCOME_ID IS NULL THEN f.RUNNING_STATUS ELSE a.RUNNING_STATUS END AS RUNNING_STATUS,
       CASE WHEN a.OUTCOME_ID IS NULL THEN f.LAST_RUN_ID ELSE a.RUN_GUID END AS LAST_RUN_ID,
       CASE WHEN a.OUTCOME_ID IS NULL THEN f.LAST_ERROR_MESSAGE
            WHEN a.RUNNING_STATUS = 2 THEN substr(a.ERROR_MESSAGE, 1, 4000) END AS LAST_ERROR_MESSAGE,
       coalesce(l.DELTA_URL, f.SOURCE_DELTA_URL) AS SOURCE_DELTA_URL,
       CASE WHEN a.OUTCOME_ID IS NULL THEN f.UPDATED_AT ELSE a.FINISHED_AT END AS UPDATED_AT
FROM feed_entities f
LEFT JOIN applied a ON a.ENTITY_ID = f.ENTITY_ID AND a.SOURCE_INSTANCE = f.SOURCE_INSTANCE
LEFT JOIN link l ON l.ENTITY_ID = f.ENTITY_ID AND l.SOURCE_INSTANCE = f.SOURCE_INSTANCE
