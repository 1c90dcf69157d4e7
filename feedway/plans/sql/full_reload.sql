-- The newest inspection batch, typed as in the view.
SELECT CASE WHEN regexp_matches(RowNum, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(RowNum, E' \t\n\r') AS DECIMAL(38,0)) END AS RowNum, Inspection_Name, Region, Location, Location_Code, CASE WHEN regexp_matches(Inspection_Date, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$') THEN TRY_CAST(regexp_extract(trim(Inspection_Date, E' \t\n\r'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(trim(Inspection_Date, E' \t\n\r'), '^[0-9-]{10}[T ]([0-9]{2}:[0-9]{2})', 1), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(trim(Inspection_Date, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{5}:([0-9]{2})', 1), ''), '00') || coalesce('.' || nullif(left(regexp_extract(trim(Inspection_Date, E' \t\n\r'), '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 6), ''), '') AS TIMESTAMP) WHEN regexp_matches(Inspection_Date, '^\s*/Date\((-?[0-9]{1,15})([+-][0-9]{4})?\)/\s*$') THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST(regexp_extract(trim(Inspection_Date, E' \t\n\r'), '^/Date\((-?[0-9]+)', 1) AS BIGINT)) END AS Inspection_Date, Category, Checklist, Section, Question_Code, Question, Answer, CASE WHEN regexp_matches(Points_Awarded, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') OR regexp_matches(lower(trim(Points_Awarded, E' \t\n\r')), '^([+-]?(inf|infinity)|nan)$') THEN TRY_CAST(replace(lower(trim(Points_Awarded, E' \t\n\r')), 'infinity', 'inf') AS DOUBLE) END AS Points_Awarded, AUDIT_ID FROM landed_answers WHERE AUDIT_ID = (SELECT max(AUDIT_ID) FROM landed_answers)
