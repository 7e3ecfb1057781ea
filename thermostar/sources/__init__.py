"""Readers for the wide indicator file, its lookups and the revision feed."""
from thermostar.sources.header import WideHeader, inspect_header
from thermostar.sources.tables import extract_sources, read_inputs, read_table, source_counts

__all__ = ["WideHeader", "extract_sources", "inspect_header", "read_inputs", "read_table", "source_counts"]
