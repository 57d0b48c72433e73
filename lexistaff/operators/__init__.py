"""DataFrame-to-DataFrame operators of the agency's data work."""
