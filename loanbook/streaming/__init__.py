"""Structured Streaming jobs over landing folders of the loan book."""
