"""Structured Streaming: the live jobs, replay of stored tables, counters and foreachBatch tables."""
