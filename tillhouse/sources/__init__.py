"""Data sources and sinks: files, stored tables, the catalog and SQL databases."""
