"""Data access and storage: source feeds, the raw zone, tables and the catalog."""
