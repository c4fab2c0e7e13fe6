"""Readers and writers for inputs, tables, exports and intermediate results."""
