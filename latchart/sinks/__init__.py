"""Writers: date-partitioned Parquet, keyed stores, catalog tables and databases."""
