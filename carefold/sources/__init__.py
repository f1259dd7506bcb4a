"""Reading and writing tables."""

from carefold.sources.tables import SOURCE_TABLES, read_table, Sources

__all__ = ["SOURCE_TABLES", "read_table", "Sources"]
