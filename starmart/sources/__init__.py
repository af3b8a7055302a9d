"""Table readers and writers for Parquet, landing CSV files, relational databases and the catalog."""
