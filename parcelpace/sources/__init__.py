"""Table I/O: schemas, raw exports, persisted pipeline stages and scratch storage."""
