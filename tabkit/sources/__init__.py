"""Declared schemas, table readers, CSV scans and sinks, raw-line parsing, versioned tables."""
