"""Table reads (Parquet, and JDBC landing), landed-page parsing and the CSV,
SQL and layout sinks."""
