"""Batch jobs that modify stored data. Each takes its input and output locations as arguments."""
