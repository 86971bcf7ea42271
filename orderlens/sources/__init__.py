"""Typed readers for the order export and the report tables."""

from orderlens.sources.tables import Inputs, read_export_csv, read_table

__all__ = ["Inputs", "read_export_csv", "read_table"]
