-- KEY_COLUNS split on ';' if present else ',', parts trimmed, blanks dropped; joined back with ','.
WITH k AS (
  SELECT ENTITY_ID, SOURCE_INSTANCE,
         coalesce(list_filter(list_transform(string_split(KEY_COLUNS, CASE WHEN contains(KEY_COLUNS, ';') THEN ';' ELSE ',' END),
                                             lambda x: trim(x, E' \t\n\r')), lambda x: x <> ''), []) AS KEYS
  FROM feed_entities)
SELECT ENTITY_ID, SOURCE_INSTANCE, KEYS, CASE WHEN len(KEYS) > 0 THEN array_to_string(KEYS, ',') END AS JOINED FROM k
