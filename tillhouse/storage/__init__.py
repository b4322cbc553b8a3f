"""Output storage: Parquet directories written by Spark, and versioned releases that track the current ones."""

from tillhouse.storage.layout import Arrange
from tillhouse.storage.scratch import (
    materialize,
    materialize_only,
    materialized,
    scratch_folder,
)
from tillhouse.storage.store import ConcurrentLoad, Load, Release, Store
from tillhouse.storage.table import Table

__all__ = [
    "Arrange",
    "ConcurrentLoad",
    "Load",
    "Release",
    "Store",
    "Table",
    "materialize",
    "materialize_only",
    "materialized",
    "scratch_folder",
]
