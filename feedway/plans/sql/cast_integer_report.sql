-- PRIORITY read as decimal(38,0): a plain decimal number rounded half away from zero, else NULL.
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR,
       CASE WHEN regexp_matches(trim(PRIORITY, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(round(TRY_CAST(trim(PRIORITY, E' \t\n\r') AS DECIMAL(38,10))) AS DECIMAL(38,0)) END AS PRIORITY_INT
FROM change_rows
