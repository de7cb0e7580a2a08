"""Data quality checks, cross-model reconciliation and source monitoring."""
