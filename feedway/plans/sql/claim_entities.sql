-- Active idle entities of instance FIELDOPS_EU claimed by run-0001 at 2026-06-01, in pool/order/entity order.
WITH c AS (
  SELECT ENTITY_ID, SOURCE_INSTANCE, SOURCE_ENTITY,
         CASE WHEN regexp_matches(trim(POOL_ID, E' \t\n\r'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(POOL_ID, E' \t\n\r') AS INTEGER) ELSE 1 END AS POOL_ID,
         CASE WHEN regexp_matches(trim(ORDER_ID, E' \t\n\r'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ORDER_ID, E' \t\n\r') AS INTEGER) ELSE 1 END AS ORDER_ID
  FROM feed_entities WHERE SOURCE_INSTANCE = 'FIELDOPS_EU' AND STATUS_ID = 1 AND RUNNING_STATUS = 0)
SELECT ENTITY_ID, SOURCE_INSTANCE, SOURCE_ENTITY, POOL_ID, ORDER_ID,
       CAST(row_number() OVER (ORDER BY POOL_ID, ORDER_ID, ENTITY_ID) AS INTEGER) AS RUN_ORDER,
       1 AS RUNNING_STATUS, 'run-0001' AS LAST_RUN_ID, TIMESTAMP '2026-06-01 00:00:00' AS UPDATED_AT
FROM c
