"""Structured Streaming jobs: sources, replay of stored tables as arriving
files, stateful operators and exactly-once file sinks."""
