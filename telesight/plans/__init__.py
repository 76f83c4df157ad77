"""End-to-end jobs: each reads the stored tables of a data root and returns a DataFrame."""
