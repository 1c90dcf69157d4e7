"""Column expressions shared by all jobs.  Everything here is a built-in Spark expression."""
