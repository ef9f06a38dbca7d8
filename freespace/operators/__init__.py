"""DataFrame -> DataFrame operators: decoding, live table, rollups, reports."""
