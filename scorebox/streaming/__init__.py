"""Structured Streaming jobs that consume the event topic. Each job resumes from its checkpoint."""
