"""Writers: text lines, Parquet with partition replacement, CSV, JSON lines, catalog tables, JDBC."""
