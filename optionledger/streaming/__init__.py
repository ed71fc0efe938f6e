"""Incremental jobs over landing folders, with Structured Streaming.

Landing files are read as a file stream in arrival order; every job keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
point without losing or repeating rows. Results go to exactly-once sinks: the
Parquet file sink, or a key merge whose replay is harmless.
"""
