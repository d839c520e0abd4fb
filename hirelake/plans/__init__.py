"""Warehouse models, data quality checks, and the batch jobs that load and publish them."""
