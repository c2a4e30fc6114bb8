"""Structured Streaming versions of the ingest jobs over a landing folder.

See ``popweave.streaming.jobs``: each job reads ``landed_lines``, keeps its
progress in a checkpoint folder and survives stops and restarts.
"""
