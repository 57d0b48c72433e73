"""Structured Streaming jobs over the status feed, task requests and the task log."""
