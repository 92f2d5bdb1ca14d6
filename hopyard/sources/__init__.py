"""Readers and writers for the paginated source, medallion layers, catalog tables and exports."""
