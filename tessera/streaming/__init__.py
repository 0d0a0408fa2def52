"""Structured Streaming jobs with exactly-once results across stops and restarts."""
