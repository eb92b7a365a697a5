"""Streaming jobs that incrementally update stored tables.

Each job processes all available data and then returns. Calling it again with the same folder resumes from the last
checkpoint, so a scheduler can run it as often as fresh results are needed.
"""
