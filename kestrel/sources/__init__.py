"""Sources: declared-schema table readers, stream sources and the paged store source."""

from kestrel.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
