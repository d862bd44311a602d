"""Sources: declared table schemas and a catalog that reads keyed tables."""

from keyedframe.sources.catalog import Catalog, keyed, read_table
from keyedframe.sources.schemas import TABLES, TableSpec

__all__ = ["TABLES", "Catalog", "TableSpec", "keyed", "read_table"]
