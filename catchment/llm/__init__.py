"""Prepare LLM training data from ingested text. The rest of the library does not depend on this package."""
