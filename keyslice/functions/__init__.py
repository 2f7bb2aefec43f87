"""Row-level helper functions, nearly all implemented with built-in Spark expressions."""
