-- Each inspection run against the previous one: rows new, unchanged, changed, and ids gone.
WITH runs AS (SELECT AUDIT_ID, lag(AUDIT_ID) OVER (ORDER BY AUDIT_ID) AS prev FROM (SELECT DISTINCT AUDIT_ID FROM landed_answers)),
cur AS (SELECT l.*, r.prev FROM landed_answers l JOIN runs r USING (AUDIT_ID)),
flags AS (
  SELECT c.AUDIT_ID,
         NOT EXISTS (SELECT 1 FROM landed_answers p WHERE p.AUDIT_ID = c.prev AND p.RowNum IS NOT DISTINCT FROM c.RowNum) AS is_new,
         EXISTS (SELECT 1 FROM landed_answers p WHERE p.AUDIT_ID = c.prev AND c.RowNum IS NOT DISTINCT FROM p.RowNum AND c.Inspection_Name IS NOT DISTINCT FROM p.Inspection_Name AND c.Region IS NOT DISTINCT FROM p.Region AND c.Location IS NOT DISTINCT FROM p.Location AND c.Location_Code IS NOT DISTINCT FROM p.Location_Code AND c.Inspection_Date IS NOT DISTINCT FROM p.Inspection_Date AND c.Category IS NOT DISTINCT FROM p.Category AND c.Checklist IS NOT DISTINCT FROM p.Checklist AND c.Section IS NOT DISTINCT FROM p.Section AND c.Question_Code IS NOT DISTINCT FROM p.Question_Code AND c.Question IS NOT DISTINCT FROM p.Question AND c.Answer IS NOT DISTINCT FROM p.Answer AND c.Points_Awarded IS NOT DISTINCT FROM p.Points_Awarded) AS is_same
  FROM cur c),
gone AS (
  SELECT r.AUDIT_ID, count(*) AS GONE FROM runs r JOIN landed_answers p ON p.AUDIT_ID = r.prev
  WHERE NOT EXISTS (SELECT 1 FROM landed_answers n WHERE n.AUDIT_ID = r.AUDIT_ID AND n.RowNum IS NOT DISTINCT FROM p.RowNum)
  GROUP BY r.AUDIT_ID)
SELECT f.AUDIT_ID, count(*) AS ROWS, count(*) FILTER (WHERE is_new) AS NEW, count(*) FILTER (WHERE is_same) AS SAME,
       count(*) - count(*) FILTER (WHERE is_new) - count(*) FILTER (WHERE is_same) AS CHANGED, coalesce(max(g.GONE), 0) AS GONE
FROM flags f LEFT JOIN gone g USING (AUDIT_ID) GROUP BY f.AUDIT_ID
