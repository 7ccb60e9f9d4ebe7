"""Structured Streaming jobs: the batch load, the quality report and the
daily volume, kept up to date as files and rows arrive."""
