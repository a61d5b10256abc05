"""Column expressions for text, URLs, timestamps, fetch outcomes and HTML."""
