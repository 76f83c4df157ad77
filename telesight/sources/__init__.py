"""Sources and sinks: daily log files, stored tables, CSV hand-offs, JDBC and tables kept by key."""
