"""Jobs over a folder of tables.  Each takes ``(spark, folder)`` and returns a DataFrame."""
