"""Structured Streaming jobs over the order change feed and export files.

Every job reads a stream, keeps only bounded state (watermarked
deduplication, windowed aggregates) and writes through a checkpointed sink,
so a stop and restart resumes from the last committed micro-batch without
losing or repeating data.
"""
