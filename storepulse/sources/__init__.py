"""Data sources and sinks: input tables, topics, databases and output tables."""
