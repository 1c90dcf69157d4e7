-- Page numbers fetched more than once in a run: copies, whether bodies agree, the copy kept.
SELECT ENTITY_ID, AUDIT_ID, PAGE_NO, count(*) AS COPIES,
       count(DISTINCT coalesce(BODY, chr(0))) = 1 AND (count(BODY) = count(*) OR count(BODY) = 0) AS SAME_BODY,
       arg_max(PAGE_ID, (FETCHED_AT, PAGE_ID)) AS KEPT_PAGE_ID
FROM response_pages GROUP BY ENTITY_ID, AUDIT_ID, PAGE_NO HAVING count(*) > 1
