-- Credential trimmed (blank NULL), pool as a sign-and-digits integer else 1, delta flag with default false.
SELECT ENTITY_ID, SOURCE_INSTANCE,
       nullif(trim(SOURCE_CONNECTION_DETAILS, E' \t\n\r'), '') AS CONNECTION,
       CASE WHEN regexp_matches(trim(POOL_ID, E' \t\n\r'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(POOL_ID, E' \t\n\r') AS INTEGER) ELSE 1 END AS POOL,
       CASE WHEN DELTA_INDICATOR IS NULL THEN FALSE ELSE lower(trim(DELTA_INDICATOR, E' \t\n\r')) IN ('1','true','t','yes','y') END AS DELTA,
       CASE WHEN DELTA_INDICATOR IS NULL THEN 0 WHEN lower(trim(DELTA_INDICATOR, E' \t\n\r')) IN ('1','true','t','yes','y') THEN 1 ELSE 0 END AS DELTA_FLAG
FROM feed_entities
