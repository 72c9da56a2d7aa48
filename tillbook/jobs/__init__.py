"""Batch jobs that maintain tables at a storage location. Each is safe to interrupt and rerun."""
