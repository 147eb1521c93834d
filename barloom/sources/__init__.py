"""Data sources and sinks: explicit schemas, raw vendor formats, the CSV archive and the output store."""
