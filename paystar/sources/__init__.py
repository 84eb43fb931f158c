"""Sources and sinks: the Parquet table folder, landing files, CSV extracts and tables."""
