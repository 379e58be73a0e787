"""Loads and jobs: staging, detail, marts, data-quality checks and whole refreshes."""
