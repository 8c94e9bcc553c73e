"""End-to-end jobs: each reads a folder of landing tables and returns a result DataFrame."""
