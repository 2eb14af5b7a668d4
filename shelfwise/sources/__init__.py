"""Readers and writers for tables, landing files, nested archives and published outputs."""
