"""Batch jobs: each reads stored tables, applies plans or reports, and publishes the result."""
