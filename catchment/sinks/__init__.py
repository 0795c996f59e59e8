"""Sinks and their output formats."""
