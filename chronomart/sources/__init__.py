"""I/O for CSV files, published tables and intermediate results."""
