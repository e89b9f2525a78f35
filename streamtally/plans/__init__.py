"""Jobs over a folder of landing tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame."""
