"""Safe writes to Parquet tables. Each table supports one writer at a time and any number of readers."""
