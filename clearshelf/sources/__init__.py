"""I/O layer: schemas, tables, directory trees, data packages and versioned output."""
