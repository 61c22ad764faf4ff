"""End-to-end jobs and one function per query, each taking (spark, base folder)."""
