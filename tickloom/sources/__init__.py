"""Data sources and sinks: captures, topics, stored tables and scratch space."""
