"""Data I/O: feed schemas, readers, response decoding and table storage."""
