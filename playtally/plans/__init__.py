"""Batch jobs that connect operators to stores. Each is safe to rerun after a failure."""
