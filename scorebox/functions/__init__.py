"""Expressions and joins shared by the batch and streaming jobs."""
