-- Every landed inspection row as landed.
SELECT RowNum, Inspection_Name, Region, Location, Location_Code, Inspection_Date, Category, Checklist, Section, Question_Code, Question, Answer, Points_Awarded, AUDIT_ID FROM landed_answers
