"""Column expressions shared by the log jobs (built-in Spark functions only)."""
