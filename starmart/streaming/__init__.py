"""Structured Streaming jobs over arriving order lines, order headers and landed files."""
