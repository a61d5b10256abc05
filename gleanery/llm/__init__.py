"""Prepare LLM training data from a document corpus. The rest of the library does not depend on this package."""
