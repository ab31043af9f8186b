"""Structured Streaming jobs over arriving error files and entity fetches.

Sources are Spark file streams, so the checkpoint's source log records which
files each micro-batch took: a restart neither loses nor repeats a file, and
late or back-dated files are still picked up (``maxFileAge`` is set far out).
Sinks are ``foreachBatch`` writers that overwrite one folder per batch id, so
re-running a batch after a failure replaces its own output: exactly once.
"""
