"""Sources and sinks: Parquet tables, CSV files and lines, topics, JDBC."""
