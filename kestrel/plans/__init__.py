"""End-to-end batch jobs: each reads tables and returns a result DataFrame."""
