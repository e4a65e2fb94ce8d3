"""Batch jobs that read from the given paths, apply operators and write the results."""
