"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and a directory for its tables and checkpoint, and returns the
running query. Restarting with the same directory resumes from the checkpoint. No job uses a
watermark, so late rows are never dropped. Only training cannot apply late data: samples for a
quarter it has already trained on are stored and counted instead.
"""
