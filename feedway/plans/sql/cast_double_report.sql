-- QUANTITY read as a double; INF / Infinity (signed) and NaN accepted; other text NULL.
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR,
       CASE WHEN regexp_matches(trim(QUANTITY, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR regexp_matches(lower(trim(QUANTITY, E' \t\n\r')), '^([+-]?(inf|infinity)|nan)$')
            THEN TRY_CAST(replace(lower(trim(QUANTITY, E' \t\n\r')), 'infinity', 'inf') AS DOUBLE) END AS QUANTITY_DBL
FROM change_rows
