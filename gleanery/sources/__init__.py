"""Data sources and sinks: Parquet tables, databases, HTTP, crawl archives and landing-zone files."""
