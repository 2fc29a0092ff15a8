"""Structured Streaming jobs over landed files.

A landing folder receives Parquet files of rows (position reports, feed
lines or text lines) in arrival order; every job reads it incrementally and
keeps its progress in a checkpoint folder, so a stop and restart neither
loses nor repeats output.
"""
