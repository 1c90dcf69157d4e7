-- The landing table holds every change row exactly as often as the input.
SELECT * FROM change_rows
