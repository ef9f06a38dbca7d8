"""End-to-end jobs over a folder of tables (``<name>.parquet`` per table)."""
