"""Typed readers for the source extracts and the work folder for written tables."""

from mercato.sources.tables import SCHEMAS, SOURCE_TABLES, read_table, read_tables
from mercato.sources.storage import fresh_folder, work_root

__all__ = ["SCHEMAS", "SOURCE_TABLES", "read_table", "read_tables", "fresh_folder", "work_root"]
