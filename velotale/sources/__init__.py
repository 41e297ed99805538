"""Table schemas, readers and writers."""

from velotale.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
