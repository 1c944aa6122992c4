"""Data sources and sinks: tables, topics, files and shared directories."""
