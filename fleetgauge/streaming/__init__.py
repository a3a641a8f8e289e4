"""Structured Streaming jobs that each watch an inbox directory and incrementally update tables."""
