"""Sources and sinks: Parquet and CSV files, staged tables, JDBC, message topics."""
