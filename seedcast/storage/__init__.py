"""Storage layer: shared folders, staging tables, numbered run folders and versioned tables with upsert support."""
