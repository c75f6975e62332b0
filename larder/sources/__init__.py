"""Typed reads of the extracts, sinks, table layouts and the table catalog."""
