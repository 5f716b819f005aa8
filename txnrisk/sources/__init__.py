"""Sources and sinks: Parquet, CSV, topics, databases and the tables that jobs maintain."""
