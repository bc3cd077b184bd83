"""Readers for the clickstream tables and raw lookup files, and table sinks."""
