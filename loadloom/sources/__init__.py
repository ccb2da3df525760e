"""Feed readers, upload and request parsers, and result storage."""
