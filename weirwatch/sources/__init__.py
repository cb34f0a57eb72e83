"""Data sources and sinks: tables, feeds, databases and model folders."""
