-- Distinct entity, table and schema names with their safe object names.
WITH n AS (SELECT SOURCE_ENTITY AS NAME FROM feed_entities UNION SELECT DESTINATION_TABLE FROM feed_entities
           UNION SELECT DESTINATION_SCHEMA FROM feed_entities)
SELECT NAME, regexp_replace(regexp_replace(replace(replace(NAME, '_x0020_', '_'), '-', '_'), '[^A-Za-z0-9_]', '', 'g'), '_+', '_', 'g') AS SANITIZED
FROM n WHERE NAME IS NOT NULL
