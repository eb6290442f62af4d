"""Table sources: declared schemas, Parquet dumps and JDBC extraction."""

from .catalog import Catalog, MissingTable, dump_load_report, load_dumps, read_table
from .schemas import SUBSYSTEMS, TABLES, TableSpec, tables_of

__all__ = ["Catalog", "MissingTable", "dump_load_report", "load_dumps", "read_table",
           "SUBSYSTEMS", "TABLES", "TableSpec", "tables_of"]
