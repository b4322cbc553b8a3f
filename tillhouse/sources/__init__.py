"""Declared schemas of the source tables, and the Parquet, CSV and JDBC connectors that read them."""

from tillhouse.sources.database import Database
from tillhouse.sources.folders import CsvFolder, ParquetFolder
from tillhouse.sources.retail import Location, Sources

__all__ = ["CsvFolder", "Database", "Location", "ParquetFolder", "Sources"]
