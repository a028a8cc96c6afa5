"""Table, file, payload and JDBC sources and sinks."""
