"""Writers: Parquet tables, partitioned and versioned marts, CSV exports, JDBC."""
