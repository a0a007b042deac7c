"""Sources: Parquet tables, CSV files and folders, and quarterly ZIP archives."""
