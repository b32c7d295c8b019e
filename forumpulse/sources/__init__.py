"""Where log lines and forum dimensions come from: message topics, log folders, tables, JDBC."""
