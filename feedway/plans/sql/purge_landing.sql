-- Inspection runs older than the two newest, with their rows before removal.
SELECT AUDIT_ID, count(*) AS ROWS FROM landed_answers
WHERE AUDIT_ID NOT IN (SELECT DISTINCT AUDIT_ID FROM landed_answers ORDER BY AUDIT_ID DESC LIMIT 2)
GROUP BY AUDIT_ID
