"""Batch jobs that read raw tables and persist their results."""
