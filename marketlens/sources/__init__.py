"""Sources and sinks: declared schemas, source tables, warehouse layers, CSV, topics, JDBC."""
