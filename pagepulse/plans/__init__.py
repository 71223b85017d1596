"""End-to-end jobs: each reads the topic tables from a folder and returns a DataFrame."""
