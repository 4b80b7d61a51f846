"""I/O for raw tables, stored results, exports and intermediate data."""
