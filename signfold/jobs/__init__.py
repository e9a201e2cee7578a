"""End-to-end batch jobs that read files or materialized tables and write their results."""
