"""I/O for input tables, CSV files, warehouse tables and scratch space."""
