"""Data I/O: explicit schemas, the table store, raw file ingestion and JDBC."""
