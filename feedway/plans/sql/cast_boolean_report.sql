-- REJECTED read as a boolean from the usual spellings, any case, surrounding white space ignored.
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR,
       CASE WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('true','t','yes','y','1') THEN TRUE
            WHEN lower(trim(REJECTED, E' \t\n\r')) IN ('false','f','no','n','0') THEN FALSE END AS REJECTED_BOOL
FROM change_rows
