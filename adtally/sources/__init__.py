"""Sources and sinks: archived tables, topic streams, the wire codec and JDBC."""
