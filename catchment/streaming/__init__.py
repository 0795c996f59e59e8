"""Structured Streaming utilities: triggers, replay of stored tables and cross-batch state."""
