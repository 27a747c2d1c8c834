"""Data sources and sinks: input tables, output tables and live services."""
