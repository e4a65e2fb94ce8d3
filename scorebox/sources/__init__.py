"""Data sources and sinks: input tables, stored tables, topics and scratch space."""
