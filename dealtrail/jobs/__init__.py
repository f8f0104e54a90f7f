"""Batch jobs that read and write tables. Each is safe to retry after a failure at any point."""
