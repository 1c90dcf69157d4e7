-- Resume point per control row: last successful delta link, else configured delta URL, else initial URL.
WITH link AS (
  SELECT * FROM (SELECT ENTITY_ID, SOURCE_INSTANCE, DELTA_URL, AUDIT_ID, row_number() OVER (PARTITION BY ENTITY_ID, SOURCE_INSTANCE
                                              ORDER BY FINISHED_AT DESC NULLS LAST, OUTCOME_ID DESC) AS rn
                 FROM run_outcomes WHERE RUNNING_STATUS = 0 AND trim(DELTA_URL, E' \t\n\r') <> '') WHERE rn = 1)
SELECT f.ENTITY_ID, f.SOURCE_INSTANCE, l.AUDIT_ID AS FROM_RUN,
       CASE WHEN l.DELTA_URL IS NOT NULL THEN l.DELTA_URL
            WHEN trim(f.SOURCE_DELTA_URL, E' \t\n\r') <> '' THEN f.SOURCE_DELTA_URL
            WHEN trim(f.SOURCE_URL_INIT, E' \t\n\r') <> '' THEN f.SOURCE_URL_INIT END AS RESUME_URL,
       l.DELTA_URL IS NULL AND coalesce(trim(f.SOURCE_DELTA_URL, E' \t\n\r'), '') = ''
         AND coalesce(trim(f.SOURCE_URL_INIT, E' \t\n\r'), '') <> '' AS IS_INITIAL
FROM feed_entities f LEFT JOIN link l ON l.ENTITY_ID = f.ENTITY_ID AND l.SOURCE_INSTANCE = f.SOURCE_INSTANCE
