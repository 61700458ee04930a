"""End-to-end jobs: read inputs, run operators, store tables, return a result view."""
