-- Landed change rows without the __metadata envelope.
SELECT SALES_DOC, ITEM_NO, MATERIAL, PLANT, QUANTITY, UNIT, NET_VALUE, CURRENCY, CHANGED_ON, REJECTED, PRIORITY, DESCRIPTION, ODQ_CHANGEMODE, ODQ_ENTITYCNTR, AUDIT_ID FROM change_rows
