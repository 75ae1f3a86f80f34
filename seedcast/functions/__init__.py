"""Column functions, with supporting Arrow helpers for operations that have no Spark built-in."""
