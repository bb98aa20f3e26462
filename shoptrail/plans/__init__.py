"""Batch jobs that read input tables, compose operators and write the results."""
