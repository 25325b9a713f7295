"""Sources and sinks for table files, topics, keyed tables and SQL databases."""
