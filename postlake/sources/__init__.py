"""Readers: the lake's tables, landed raw files and the stored zones."""
