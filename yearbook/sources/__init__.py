"""Readers and writers for CSV extracts, delivery directories, stored tables and scratch space."""
