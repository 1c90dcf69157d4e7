-- Selection settings parsed and written back in canonical form.
WITH s AS (
  SELECT ENTITY_ID, SOURCE_INSTANCE, SELECTION_JSON,
         coalesce(json_valid(SELECTION_JSON), FALSE)
           AND json_type(CASE WHEN json_valid(SELECTION_JSON) THEN SELECTION_JSON ELSE '0' END) = 'OBJECT' AS obj
  FROM feed_entities),
m AS (
  SELECT *, json_extract_string(CASE WHEN obj THEN SELECTION_JSON ELSE '{}' END, '$.start_date') AS sd,
         json_extract_string(CASE WHEN obj THEN SELECTION_JSON ELSE '{}' END, '$.filter') AS f FROM s)
SELECT ENTITY_ID, SOURCE_INSTANCE, SELECTION_JSON IS NULL OR coalesce(obj, FALSE) AS VALID, sd AS START_DATE, f AS FILTER,
       CASE WHEN sd IS NOT NULL AND f IS NOT NULL THEN '{"start_date":' || to_json(sd) || ',"filter":' || to_json(f) || '}'
            WHEN sd IS NOT NULL THEN '{"start_date":' || to_json(sd) || '}'
            WHEN f IS NOT NULL THEN '{"filter":' || to_json(f) || '}' END AS CANONICAL
FROM m
