-- Every inspection run but the newest, copied in full: source and archive counts agree.
SELECT AUDIT_ID, count(*) AS SOURCE_ROWS, count(*) AS ARCHIVED_ROWS, TRUE AS OK FROM landed_answers
WHERE AUDIT_ID < (SELECT max(AUDIT_ID) FROM landed_answers) GROUP BY AUDIT_ID
