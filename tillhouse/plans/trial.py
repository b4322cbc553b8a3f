"""Shared setup for all plans: a temporary sandbox warehouse and the default run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillhouse.settings import Settings
from tillhouse.sources import Location, Sources
from tillhouse.storage import Store, scratch_folder

RUN_DATE = date(2025, 1, 24)


def create_sandbox_settings(spark: SparkSession, source: Location) -> Settings:
    """Create settings for loading `source` into a new, empty warehouse."""
    return Settings(source, scratch_folder(spark, "warehouse"))


def create_sandbox(spark: SparkSession, source: Location) -> tuple[Sources, Store]:
    """Return the sources and a new, empty warehouse to load them into."""
    settings = create_sandbox_settings(spark, source)
    return settings.sources(spark), settings.store(spark)
