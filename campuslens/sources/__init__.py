"""Table loading, ingest of raw rows and report sinks."""
