"""I/O for table directories, inbound CSV files, keyed tables and the shared scratch directory."""
