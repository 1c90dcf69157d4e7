-- Per landed inspection column: type, NULL count and share, distinct count, row and column counts.
SELECT 1 AS POSITION, 'RowNum' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE RowNum IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE RowNum IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT RowNum) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 2 AS POSITION, 'Inspection_Name' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Inspection_Name IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Inspection_Name IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Inspection_Name) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 3 AS POSITION, 'Region' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Region IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Region IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Region) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 4 AS POSITION, 'Location' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Location IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Location IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Location) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 5 AS POSITION, 'Location_Code' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Location_Code IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Location_Code IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Location_Code) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 6 AS POSITION, 'Inspection_Date' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Inspection_Date IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Inspection_Date IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Inspection_Date) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 7 AS POSITION, 'Category' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Category IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Category IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Category) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 8 AS POSITION, 'Checklist' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Checklist IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Checklist IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Checklist) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 9 AS POSITION, 'Section' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Section IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Section IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Section) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 10 AS POSITION, 'Question_Code' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Question_Code IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Question_Code IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Question_Code) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 11 AS POSITION, 'Question' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Question IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Question IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Question) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 12 AS POSITION, 'Answer' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Answer IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Answer IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Answer) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 13 AS POSITION, 'Points_Awarded' AS COLUMN_NAME, 'string' AS DATA_TYPE,
       count(*) FILTER (WHERE Points_Awarded IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE Points_Awarded IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT Points_Awarded) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
UNION ALL
SELECT 14 AS POSITION, 'AUDIT_ID' AS COLUMN_NAME, 'bigint' AS DATA_TYPE,
       count(*) FILTER (WHERE AUDIT_ID IS NULL) AS NULL_COUNT,
       round_even(100.0 * count(*) FILTER (WHERE AUDIT_ID IS NULL) / count(*), 2) AS NULL_PCT,
       count(DISTINCT AUDIT_ID) AS DISTINCT_COUNT, count(*) AS ROW_COUNT, 14 AS COLUMN_COUNT FROM landed_answers
