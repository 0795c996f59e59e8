"""Parsers for payload formats with no built-in Spark function. Each handles one payload at a time."""
