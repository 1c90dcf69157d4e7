-- CHANGED_ON as timestamp: ISO date[-time[.fraction]][zone dropped], or /Date(ms)/ after the epoch.
WITH c AS (SELECT *, trim(CHANGED_ON, E' \t\n\r') AS t FROM change_rows)
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR,
  CASE
    WHEN regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?$')
    THEN TRY_CAST(
      regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
      coalesce(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' ||
      coalesce(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), ''), '00') ||
      coalesce('.' || nullif(left(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]+)', 1), 6), ''), '')
      AS TIMESTAMP)
    WHEN regexp_matches(t, '^/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/$')
    THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(t, '^/Date\((-?[0-9]+)', 1) AS BIGINT))
  END AS CHANGED_ON_TS
FROM c
