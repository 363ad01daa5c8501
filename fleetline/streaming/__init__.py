"""Structured Streaming jobs for reading feeds that arrive file by file."""
