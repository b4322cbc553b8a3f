"""Streaming ingestion of nightly channel snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.merging import insert_new
from tillhouse.operators.versions import build_scd2_from_snapshots
from tillhouse.sources.schemas import BIGINT, DATE, columns
from tillhouse.storage import Load, Table
from tillhouse.streaming.runner import FileStream, StreamOptions
from tillhouse.tables import CHANNEL_ATTRIBUTES
from tillhouse.transforms.channels import channel_attribute_columns

CHANNEL_SNAPSHOTS = Table(
    "channel_nights",
    columns(snapshot_date=DATE, channel_id=BIGINT, **CHANNEL_ATTRIBUTES),
    key=("snapshot_date", "channel_id"),
    day="snapshot_date",
    check_key=False,
)
CHANNEL_TERMS = Table(
    "dim_channel_terms",
    columns(channel_id=BIGINT, from_date=DATE, to_date=DATE, **CHANNEL_ATTRIBUTES),
    key=("channel_id", "from_date"),
    check_key=False,
)


def stream_dim_channel(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain the SCD Type 2 history of channel terms from incoming snapshots, including channels with no sales."""
    stream = FileStream(spark, source, "dim_channel", options)
    stream.run(stream.read("channel_snapshots"), merge_snapshots)
    return stream.store.read(CHANNEL_TERMS)


def merge_snapshots(load: Load, snapshots: DataFrame) -> None:
    """Insert a micro-batch of snapshots and rebuild the SCD Type 2 history.

    An out-of-order snapshot can split or merge versions, so all snapshots are retained. They take one row per
    channel and snapshot date, regardless of sales volume.
    """
    insert_new(
        load,
        CHANNEL_SNAPSHOTS,
        snapshots.select(
            "snapshot_date", "channel_id", *channel_attribute_columns()
        ).distinct(),
    )
    versions = build_scd2_from_snapshots(
        load.read(CHANNEL_SNAPSHOTS),
        "channel_id",
        "snapshot_date",
        list(CHANNEL_ATTRIBUTES),
    )
    load.overwrite(CHANNEL_TERMS, versions)
