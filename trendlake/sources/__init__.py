"""Sources and sinks: tables by path, the bronze JSON lake, silver and gold Parquet, feeds."""
