"""Batch jobs that orchestrate operators and write their results."""
