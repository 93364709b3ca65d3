"""Reading and writing tables: landed Parquet, CSV and document collections."""
