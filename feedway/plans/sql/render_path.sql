-- Landing path per outcome of a configured entity: rendered file name under the trimmed directory.
WITH c AS (SELECT DISTINCT ENTITY_ID, SOURCE_INSTANCE, PARQUET_FILENAME, STAGE_DIRECTORY FROM feed_entities),
j AS (
  SELECT o.OUTCOME_ID, o.ENTITY_ID,
         CASE WHEN trim(c.PARQUET_FILENAME, E' \t\n\r') <> '' THEN
              replace(replace(c.PARQUET_FILENAME, '{audit_id}', CAST(o.AUDIT_ID AS VARCHAR)), '{guid}', o.RUN_GUID) END AS NAME,
         regexp_replace(trim(c.STAGE_DIRECTORY, E' \t\n\r'), '^/+|/+$', '', 'g') AS DIRECTORY
  FROM run_outcomes o JOIN c ON o.ENTITY_ID = c.ENTITY_ID AND o.SOURCE_INSTANCE = c.SOURCE_INSTANCE)
SELECT OUTCOME_ID, ENTITY_ID, NAME, DIRECTORY,
       CASE WHEN NAME IS NULL THEN NULL WHEN DIRECTORY IS NULL OR DIRECTORY = '' THEN NAME
            ELSE DIRECTORY || '/' || regexp_replace(NAME, '^/+', '') END AS PATH
FROM j
