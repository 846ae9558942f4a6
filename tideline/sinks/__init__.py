"""Writers for Parquet tables in the Spark catalog and for database warehouses."""
