"""Runnable jobs: each takes a session and the folder of agency tables, reads
what it needs, writes the outputs it owns, and returns its result DataFrame."""
