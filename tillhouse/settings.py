"""Source and target settings for jobs, read from the `spark.tillhouse.*` keys of the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.operators.versions import MissingMemberPolicy
from tillhouse.sources import CsvFolder, Database, Location, ParquetFolder, Sources
from tillhouse.storage import Store

CONFIG_PREFIX = "spark.tillhouse."

_FOLDER_FORMATS = {"parquet": ParquetFolder, "csv": CsvFolder}


@dataclass(frozen=True)
class ChannelRules:
    """Channel dimension rules: the policy for a channel with no sales on a day, and the flags set on each version."""

    absent: MissingMemberPolicy = MissingMemberPolicy.EXPIRE
    is_active: int = 1
    is_digital: int = 1


@dataclass(frozen=True)
class Settings:
    """Job configuration: source location, warehouse path and load options."""

    source: Location
    target: str
    current_channels: bool = False
    corrected: bool = False
    edited: bool = False
    channel_rules: ChannelRules = ChannelRules()

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        target = spark.conf.get(f"{CONFIG_PREFIX}target.path", None)
        if not target:
            raise ValueError(
                f"set {CONFIG_PREFIX}target.path to the folder of the warehouse"
            )
        return cls(
            source=get_source_location(spark),
            target=target,
            current_channels=_get_config_choice(
                spark, "source.channels", "snapshots", "current"
            )
            == "current",
            corrected=_get_config_choice(
                spark, "source.orders", "recorded", "corrected"
            )
            == "corrected",
            edited=_get_config_choice(spark, "source.catalog", "listed", "edited")
            == "edited",
            channel_rules=ChannelRules(
                MissingMemberPolicy(
                    _get_config_choice(spark, "quietChannels", *MissingMemberPolicy)
                )
            ),
        )

    def sources(self, spark: SparkSession) -> Sources:
        return Sources(
            spark, self.source, self.current_channels, self.corrected, self.edited
        )

    def store(self, spark: SparkSession) -> Store:
        return Store(spark, self.target)


def get_source_location(spark: SparkSession) -> Location:
    """Return the source location: the folder at `source.path` if set, otherwise the database at `source.url`."""
    if path := spark.conf.get(f"{CONFIG_PREFIX}source.path", None):
        return _FOLDER_FORMATS[
            _get_config_choice(spark, "source.format", *_FOLDER_FORMATS)
        ](path)
    database = get_configured_database(spark, "source")
    if database is None:
        raise ValueError(
            f"set {CONFIG_PREFIX}source.path to a folder of tables, or {CONFIG_PREFIX}source.url to a database"
        )
    return database


def get_staging_location(spark: SparkSession) -> ParquetFolder | Database:
    """Return the external staging location: the Parquet folder at `staging.path` if set, otherwise a database."""
    if path := spark.conf.get(f"{CONFIG_PREFIX}staging.path", None):
        return ParquetFolder(path)
    database = get_configured_database(spark, "staging")
    if database is None:
        raise ValueError(
            f"set {CONFIG_PREFIX}staging.path to a folder of tables, or {CONFIG_PREFIX}staging.url to a database"
        )
    return database


def get_configured_database(spark: SparkSession, role: str) -> Database | None:
    """Return the database configured for `role` (`source`, `staging` or `target`), or None if its `url` is unset."""
    prefix = f"{CONFIG_PREFIX}{role}."
    db_config = _get_config_by_prefix(spark, prefix)
    if "url" not in db_config:
        return None
    return Database(
        url=db_config["url"],
        user=db_config.get("user"),
        password=db_config.get("password"),
        jdbc_class=db_config.get("jdbcClass"),
        connections=int(db_config.get("connections", Database.connections)),
        table_names=_get_config_by_prefix(spark, f"{prefix}table."),
        split_by=_get_config_by_prefix(spark, f"{prefix}splitBy."),
        range_by=_get_config_by_prefix(spark, f"{prefix}rangeBy."),
        options=_get_config_by_prefix(spark, f"{prefix}option."),
    )


def _get_config_choice(spark: SparkSession, name: str, *choices: str) -> str:
    """Read a setting and validate it against `choices`, defaulting to the first choice."""
    value = spark.conf.get(f"{CONFIG_PREFIX}{name}", None) or choices[0]
    if value not in choices:
        raise ValueError(
            f"{CONFIG_PREFIX}{name} must be one of {', '.join(choices)}, got {value!r}"
        )
    return value


def _get_config_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
