"""Structured Streaming jobs that keep stored tables up to date.

The jobs use no watermarks, so late data is never dropped and results do not depend on input order or batch
boundaries. Each module ends with queries that replay a directory of input tables through its jobs.
"""
