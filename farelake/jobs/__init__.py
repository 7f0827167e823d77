"""Idempotent batch jobs that write to the lake. Each is safe to rerun after success or failure."""
