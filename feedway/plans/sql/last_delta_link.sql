-- Per run: the delta link of the last page (in page order) that has one.
WITH pages AS (SELECT p.*, coalesce(f.RESPONSE_FORMAT, 'atom_xml_v3') AS FORMAT
              FROM response_pages p JOIN (SELECT ENTITY_ID, any_value(RESPONSE_FORMAT) AS RESPONSE_FORMAT FROM feed_entities GROUP BY 1) f USING (ENTITY_ID)),
j AS (SELECT *, CASE WHEN FORMAT = 'odata_v4_json' THEN BODY->'$.value' ELSE BODY->'$.d.results' END AS rs FROM pages
      WHERE HTTP_STATUS = 200 AND FORMAT IN ('odata_v2_json', 'odata_v4_json', 'odata_sap') AND json_valid(BODY)),
l AS (SELECT *, CASE WHEN FORMAT = 'odata_v4_json' THEN CASE WHEN (BODY->>'$."@odata.deltaLink"') IS NULL OR (BODY->>'$."@odata.deltaLink"') = '' THEN NULL WHEN regexp_matches((BODY->>'$."@odata.deltaLink"'), '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN (BODY->>'$."@odata.deltaLink"') WHEN starts_with((BODY->>'$."@odata.deltaLink"'), '/') THEN regexp_extract(URL, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) || (BODY->>'$."@odata.deltaLink"') WHEN starts_with((BODY->>'$."@odata.deltaLink"'), '?') THEN regexp_extract(URL, '^([^?#]*)', 1) || (BODY->>'$."@odata.deltaLink"') ELSE regexp_extract(URL, '^(.*/)[^/?#]*([?#].*)?$', 1) || (BODY->>'$."@odata.deltaLink"') END
                     ELSE nullif(BODY->>'$.d.__delta', '') END AS DELTA_LINK FROM j)
SELECT ENTITY_ID, AUDIT_ID, arg_max(PAGE_ID, (PAGE_NO, FETCHED_AT, PAGE_ID)) AS PAGE_ID,
       arg_max(DELTA_LINK, (PAGE_NO, FETCHED_AT, PAGE_ID)) AS DELTA_LINK
FROM l WHERE DELTA_LINK IS NOT NULL GROUP BY ENTITY_ID, AUDIT_ID
