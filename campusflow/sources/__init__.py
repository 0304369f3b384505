"""Table schemas, loading, request parsing, connectors and sinks."""
