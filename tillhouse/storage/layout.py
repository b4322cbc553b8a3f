"""Partitioning and file layout for Parquet tables."""

from __future__ import annotations

from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import estimate_num_partitions
from tillhouse.storage.table import Table

UNDATED = "undated"

# Length of the ISO date prefix used as the partition value.
_LABEL_LENGTH = {"month": 7, "day": 10}
# Maximum salt buckets per day. Spark coalesces small partitions and splits large ones further.
_PARTS_PER_DAY = {"month": 8, "day": 1}
# With fewer shuffle partitions, the salt buckets of a skewed day would often hash to the same partition.
_MIN_PARTITIONS = 256
# Days are rewritten in full, so smaller files save I/O on every rewrite. Parquet v2 pages delta-encode sorted IDs.
_DATED_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Arrange(Enum):
    """Write distribution mode for date-partitioned tables. Each file is always sorted by date and key.

    `BY_DAY` repartitions by date, splitting skewed days across tasks as needed. `SORTED` also sorts rows
    across files, at the cost of a count and a sampling pass. `AS_READ` skips the shuffle and suits data read
    directly from another date-partitioned table.
    """

    BY_DAY = auto()
    SORTED = auto()
    AS_READ = auto()


def get_partition_folder(granularity: str, day: date | None) -> str:
    """Return the partition directory name that `write_parquet` uses for `day`."""
    partition_value = day.isoformat()[: _LABEL_LENGTH[granularity]] if day else UNDATED
    return f"stored_{granularity}={partition_value}"


def write_parquet(
    table: Table, df: DataFrame, path: str, distribution: Arrange
) -> None:
    """Write `df` as Parquet to a new directory, limiting the number of rows per file."""
    if not table.day:
        df.write.option("maxRecordsPerFile", table.rows_per_file).parquet(path)
        return
    if distribution == Arrange.BY_DAY:
        df = repartition_by_day(table, df)
    elif distribution == Arrange.SORTED:
        num_partitions = estimate_num_partitions(df.sparkSession, df.count())
        df = (
            df.repartitionByRange(num_partitions, *table.order)
            if num_partitions
            else df.repartitionByRange(*table.order)
        )
    partition_col = f"stored_{table.folder_per}"
    partition_value = F.substring(
        F.col(table.day).cast("string"), 1, _LABEL_LENGTH[table.folder_per]
    )
    (
        df.withColumn(partition_col, F.coalesce(partition_value, F.lit(UNDATED)))
        .sortWithinPartitions(partition_col, *table.order)
        .write.options(maxRecordsPerFile=table.rows_per_file, **_DATED_WRITE_OPTIONS)
        .partitionBy(partition_col)
        .parquet(path)
    )


def repartition_by_day(table: Table, df: DataFrame) -> DataFrame:
    """Apply the `Arrange.BY_DAY` shuffle. Callers can add columns afterwards and write with `AS_READ`."""
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_PARTITIONS
    )
    salt = F.spark_partition_id() % _PARTS_PER_DAY[table.folder_per]
    return (
        df.withColumn("_part", salt)
        .hint("rebalance", num_partitions, table.day, "_part")
        .drop("_part")
    )
