"""File I/O for landing batches, tables and snapshots."""
