"""End-to-end jobs that read inputs and write tables. All jobs are idempotent."""
