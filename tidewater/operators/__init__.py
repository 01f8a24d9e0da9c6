"""Reusable DataFrame operators: merge, versioning, quality checks, sinks, paging."""
