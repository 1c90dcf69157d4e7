-- Accepted settings written back in the flat control-row form.
WITH n AS (
WITH f AS (
  SELECT *, CASE WHEN TASK_JSON IS NOT NULL AND json_valid(TASK_JSON) THEN TASK_JSON END AS tj_raw,
         coalesce(json_valid(TASK_JSON), FALSE) AS tj_ok
  FROM feed_entities),
g AS (SELECT *, CASE WHEN tj_ok AND json_type(tj_raw) = 'OBJECT' THEN tj_raw ELSE '{}' END AS tj,
             tj_ok AND json_type(CASE WHEN tj_ok THEN tj_raw ELSE '0' END) = 'OBJECT' AS tj_obj FROM f),
h AS (SELECT *, tj_obj AND NOT coalesce(trim(json_extract_string(tj, '$.entity.entity_id'), E' \t\n\r'), '') = '' AND NOT coalesce(trim(json_extract_string(tj, '$.entity.source_instance'), E' \t\n\r'), '') = ''
               AND NOT coalesce(trim(json_extract_string(tj, '$.entity.entity_name'), E' \t\n\r'), '') = '' AND NOT coalesce(trim(json_extract_string(tj, '$.source.credential'), E' \t\n\r'), '') = '' AS tj_complete FROM g)
SELECT ENTITY_ID, nullif(trim(SOURCE_INSTANCE, E' \t\n\r'), '') AS SOURCE_INSTANCE,
  CASE WHEN TASK_JSON IS NULL THEN nullif(trim(SOURCE_ENTITY, E' \t\n\r'), '') WHEN tj_complete THEN nullif(trim(json_extract_string(tj, '$.entity.entity_name'), E' \t\n\r'), '') END AS SOURCE_ENTITY,
  CASE WHEN TASK_JSON IS NULL THEN coalesce(nullif(trim(SOURCE_TYPE, E' \t\n\r'), ''), 'rest_api') WHEN tj_complete THEN coalesce(nullif(trim(json_extract_string(tj, '$.entity.source_type'), E' \t\n\r'), ''), 'rest_api') END AS SOURCE_TYPE,
  CASE WHEN TASK_JSON IS NULL THEN coalesce(nullif(trim(RESPONSE_FORMAT, E' \t\n\r'), ''), 'atom_xml_v3') WHEN tj_complete THEN coalesce(nullif(trim(json_extract_string(tj, '$.source.response_format'), E' \t\n\r'), ''), 'atom_xml_v3') END AS RESPONSE_FORMAT,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN regexp_matches(trim(POOL_ID, E' \t\n\r'), '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(trim(POOL_ID, E' \t\n\r') AS INTEGER), 1) ELSE 1 END WHEN tj_complete THEN CASE WHEN regexp_matches(trim(json_extract_string(tj, '$.entity.pool_id'), E' \t\n\r'), '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(trim(json_extract_string(tj, '$.entity.pool_id'), E' \t\n\r') AS INTEGER), 1) ELSE 1 END END AS POOL_ID,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN regexp_matches(trim(ORDER_ID, E' \t\n\r'), '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(trim(ORDER_ID, E' \t\n\r') AS INTEGER), 1) ELSE 1 END WHEN tj_complete THEN CASE WHEN regexp_matches(trim(json_extract_string(tj, '$.entity.order_id'), E' \t\n\r'), '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(trim(json_extract_string(tj, '$.entity.order_id'), E' \t\n\r') AS INTEGER), 1) ELSE 1 END END AS ORDER_ID,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN DELTA_INDICATOR IS NULL THEN FALSE ELSE lower(trim(DELTA_INDICATOR, E' \t\n\r')) IN ('1','true','t','yes','y') END WHEN tj_complete THEN CASE WHEN json_extract_string(tj, '$.entity.delta_enabled') IS NULL THEN FALSE ELSE lower(trim(json_extract_string(tj, '$.entity.delta_enabled'), E' \t\n\r')) IN ('1','true','t','yes','y') END END AS DELTA,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN ARCHIVE_ENABLED IS NULL THEN FALSE ELSE lower(trim(ARCHIVE_ENABLED, E' \t\n\r')) IN ('1','true','t','yes','y') END WHEN tj_complete THEN CASE WHEN json_extract_string(tj, '$.bronze.archive.enabled') IS NULL THEN FALSE ELSE lower(trim(json_extract_string(tj, '$.bronze.archive.enabled'), E' \t\n\r')) IN ('1','true','t','yes','y') END END AS ARCHIVE_ENABLED,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN ARCHIVE_OVERWRITE IS NULL THEN TRUE ELSE lower(trim(ARCHIVE_OVERWRITE, E' \t\n\r')) IN ('1','true','t','yes','y') END WHEN tj_complete THEN CASE WHEN json_extract_string(tj, '$.bronze.archive.overwrite') IS NULL THEN TRUE ELSE lower(trim(json_extract_string(tj, '$.bronze.archive.overwrite'), E' \t\n\r')) IN ('1','true','t','yes','y') END END AS ARCHIVE_OVERWRITE,
  CASE WHEN TASK_JSON IS NULL THEN CASE WHEN ARCHIVE_DELETE_SOURCE_AFTER IS NULL THEN FALSE ELSE lower(trim(ARCHIVE_DELETE_SOURCE_AFTER, E' \t\n\r')) IN ('1','true','t','yes','y') END WHEN tj_complete THEN CASE WHEN json_extract_string(tj, '$.bronze.archive.delete_source_blob_after_archive') IS NULL THEN FALSE ELSE lower(trim(json_extract_string(tj, '$.bronze.archive.delete_source_blob_after_archive'), E' \t\n\r')) IN ('1','true','t','yes','y') END END AS DELETE_AFTER_ARCHIVE,
  CASE WHEN TASK_JSON IS NULL THEN coalesce(list_filter(list_transform(string_split(KEY_COLUNS, CASE WHEN contains(KEY_COLUNS, ';') THEN ';' ELSE ',' END), lambda k: trim(k, E' \t\n\r')), lambda k: k <> ''), []) WHEN tj_complete THEN coalesce(list_filter(list_transform(string_split(json_extract_string(tj, '$.entity.business_keys'), CASE WHEN contains(json_extract_string(tj, '$.entity.business_keys'), ';') THEN ';' ELSE ',' END), lambda k: trim(k, E' \t\n\r')), lambda k: k <> ''), []) END AS BUSINESS_KEYS,
  CASE WHEN TASK_JSON IS NULL THEN json_extract_string(CASE WHEN json_valid(SELECTION_JSON) AND json_type(CASE WHEN json_valid(SELECTION_JSON) THEN SELECTION_JSON ELSE '0' END) = 'OBJECT' THEN SELECTION_JSON ELSE '{}' END, '$.start_date')
       WHEN tj_complete THEN json_extract_string(tj, '$.source.selection.start_date') END AS START_DATE,
  CASE WHEN TASK_JSON IS NULL THEN json_extract_string(CASE WHEN json_valid(SELECTION_JSON) AND json_type(CASE WHEN json_valid(SELECTION_JSON) THEN SELECTION_JSON ELSE '0' END) = 'OBJECT' THEN SELECTION_JSON ELSE '{}' END, '$.filter')
       WHEN tj_complete THEN json_extract_string(tj, '$.source.selection.filter') END AS FILTER,
  CASE WHEN TASK_JSON IS NOT NULL THEN CASE WHEN NOT tj_complete THEN 'task_json' END
       WHEN ENTITY_ID IS NULL OR ENTITY_ID <= 0 THEN 'entity_id'
       WHEN coalesce(trim(SOURCE_INSTANCE, E' \t\n\r'), '') = '' THEN 'source_instance'
       WHEN coalesce(trim(SOURCE_ENTITY, E' \t\n\r'), '') = '' THEN 'source_entity'
       WHEN coalesce(trim(SOURCE_CONNECTION_DETAILS, E' \t\n\r'), '') = '' THEN 'credential' END AS REJECT_REASON
FROM h
)
SELECT ENTITY_ID, SOURCE_INSTANCE, POOL_ID, ORDER_ID, CAST(DELTA AS INTEGER) AS DELTA_INDICATOR,
       CAST(ARCHIVE_ENABLED AS INTEGER) AS ARCHIVE_ENABLED, CAST(ARCHIVE_OVERWRITE AS INTEGER) AS ARCHIVE_OVERWRITE,
       CAST(DELETE_AFTER_ARCHIVE AS INTEGER) AS ARCHIVE_DELETE_SOURCE_AFTER,
       CASE WHEN len(BUSINESS_KEYS) > 0 THEN array_to_string(BUSINESS_KEYS, ',') END AS KEY_COLUNS,
       CASE WHEN START_DATE IS NOT NULL AND FILTER IS NOT NULL THEN '{"start_date":' || to_json(START_DATE) || ',"filter":' || to_json(FILTER) || '}'
            WHEN START_DATE IS NOT NULL THEN '{"start_date":' || to_json(START_DATE) || '}'
            WHEN FILTER IS NOT NULL THEN '{"filter":' || to_json(FILTER) || '}' END AS SELECTION_JSON
FROM n WHERE REJECT_REASON IS NULL
