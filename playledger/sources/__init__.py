"""Data sources and sinks: table definitions, page readers and published tables."""
