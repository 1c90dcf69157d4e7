-- Records of the sales entity's latest page copies, its declared fields as text, stamped with the run.
WITH p AS (SELECT * FROM response_pages WHERE ENTITY_ID = 3101 AND HTTP_STATUS = 200 AND json_valid(BODY)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ENTITY_ID, AUDIT_ID, PAGE_NO ORDER BY FETCHED_AT DESC, PAGE_ID DESC) AS rn FROM p) WHERE rn = 1),
r AS (SELECT AUDIT_ID, unnest(CAST(BODY->'$.d.results' AS JSON[])) AS rec FROM latest WHERE json_type(BODY, '$.d.results') = 'ARRAY')
SELECT rec->>'$.SALES_DOC' AS SALES_DOC, rec->>'$.ITEM_NO' AS ITEM_NO, rec->>'$.MATERIAL' AS MATERIAL, rec->>'$.PLANT' AS PLANT, rec->>'$.QUANTITY' AS QUANTITY, rec->>'$.UNIT' AS UNIT, rec->>'$.NET_VALUE' AS NET_VALUE, rec->>'$.CURRENCY' AS CURRENCY, rec->>'$.CHANGED_ON' AS CHANGED_ON, rec->>'$.REJECTED' AS REJECTED, rec->>'$.PRIORITY' AS PRIORITY, rec->>'$.DESCRIPTION' AS DESCRIPTION, rec->>'$.ODQ_CHANGEMODE' AS ODQ_CHANGEMODE, rec->>'$.ODQ_ENTITYCNTR' AS ODQ_ENTITYCNTR, AUDIT_ID FROM r
