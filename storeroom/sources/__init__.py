"""Reading tables and file listings, and writing partitions, versions and NDJSON."""
