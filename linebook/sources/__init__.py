"""Sources and sinks: stored and catalog tables, text files, JDBC and synthetic call records."""
