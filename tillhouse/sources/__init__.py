"""Data sources and sinks: input tables, persisted tables, files and databases."""
