"""Scans, sources and sinks: table readers, the inbox and CSV files."""
