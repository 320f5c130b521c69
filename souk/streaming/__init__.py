"""Structured Streaming jobs over the form log, each ending with the rows of its batch twin."""
