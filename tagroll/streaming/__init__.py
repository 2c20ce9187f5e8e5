"""Structured Streaming forms of the jobs: topics in, closed windows out."""
