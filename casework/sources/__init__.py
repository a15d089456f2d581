"""I/O for record tables, message streams, landing folders and shared scratch space."""
