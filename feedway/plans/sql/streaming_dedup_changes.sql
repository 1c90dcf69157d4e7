-- Each distinct landed change row once.
SELECT DISTINCT * FROM change_rows
