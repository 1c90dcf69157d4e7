-- Latest change per (SALES_DOC, ITEM_NO): highest run, then highest counter (NULL above any
-- number), then the row greatest by its columns as text (NULL lowest); plus the key's row count.
WITH c AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(ODQ_ENTITYCNTR, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(TRY_CAST(trim(ODQ_ENTITYCNTR, E' \t\n\r') AS DOUBLE) AS DECIMAL(38,10)) END AS cnt
  FROM change_rows
), r AS (
  SELECT *,
    count(*) OVER (PARTITION BY SALES_DOC, ITEM_NO) AS CHANGES,
    row_number() OVER (PARTITION BY SALES_DOC, ITEM_NO ORDER BY AUDIT_ID DESC, (cnt IS NULL) DESC, cnt DESC,
      MATERIAL DESC NULLS LAST, PLANT DESC NULLS LAST, QUANTITY DESC NULLS LAST, UNIT DESC NULLS LAST,
      NET_VALUE DESC NULLS LAST, CURRENCY DESC NULLS LAST, CHANGED_ON DESC NULLS LAST, REJECTED DESC NULLS LAST,
      PRIORITY DESC NULLS LAST, DESCRIPTION DESC NULLS LAST, ODQ_CHANGEMODE DESC NULLS LAST,
      ODQ_ENTITYCNTR DESC NULLS LAST, __metadata DESC NULLS LAST) AS rn
  FROM c
)
SELECT SALES_DOC, ITEM_NO, MATERIAL, PLANT, QUANTITY, UNIT, NET_VALUE, CURRENCY, CHANGED_ON, REJECTED,
       PRIORITY, DESCRIPTION, ODQ_CHANGEMODE, ODQ_ENTITYCNTR, AUDIT_ID, CHANGES
FROM r WHERE rn = 1
