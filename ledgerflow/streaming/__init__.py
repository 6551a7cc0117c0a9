"""Structured Streaming jobs: the order feed from a folder of headerless CSV drops."""
