"""End-to-end jobs: each function takes a session and the folder holding the
topic tables (one Parquet table per topic) and returns the job's DataFrame."""
