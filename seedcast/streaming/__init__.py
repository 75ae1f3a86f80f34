"""Structured Streaming jobs. Each takes a streaming DataFrame and a folder for its tables and checkpoints."""
