"""Data sources and sinks: table definitions, the table store, text files and streams."""
