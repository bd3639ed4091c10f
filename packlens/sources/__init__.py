"""Readers and writers for tables, sheets, document folders and versioned datasets."""
