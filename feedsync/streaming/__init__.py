"""Structured Streaming pieces: sources over landed files, stateful counters,
stream-static coverage and store-writing micro-batch sinks."""
