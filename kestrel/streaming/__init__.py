"""Structured Streaming jobs: windowed message counts, word counts, line passthrough."""
