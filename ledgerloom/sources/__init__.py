"""I/O for input tables, CSV files, job outputs, stored tables and scratch space."""
