"""Structured Streaming jobs. Each takes a source, its sinks and a checkpoint location."""
