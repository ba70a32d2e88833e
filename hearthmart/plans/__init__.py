"""Warehouse jobs: generated dimensions, staging, loading, reports, audits and the status feed."""
