-- Landed fields as text: the description unchanged, the metadata envelope and the run id as text.
SELECT SALES_DOC, ITEM_NO, AUDIT_ID, ODQ_ENTITYCNTR, DESCRIPTION AS DESCRIPTION_TEXT, __metadata AS METADATA_TEXT,
       CAST(AUDIT_ID AS VARCHAR) AS AUDIT_TEXT FROM change_rows
