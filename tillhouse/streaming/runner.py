"""Run streaming queries that commit each micro-batch to a `Store`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import ParquetFolder, Sources
from tillhouse.storage import Load, Store, scratch_folder


@dataclass(frozen=True)
class StreamOptions:
    """Storage and trigger options for a stream.

    Without a `store`, the stream starts fresh in a scratch directory; given the store of an earlier run, it resumes
    from its checkpoint. Without a trigger `interval`, such as "1 minute", it processes the available files and stops.
    `current_channels` uses the current channel table, for dates whose nightly snapshot has not been taken yet.
    """

    store: Store | None = None
    files_per_batch: int | None = 1000
    interval: str | None = None
    current_channels: bool = False


class FileStream:
    """A named stream from a directory of Parquet tables into a `store`. `sources` provides the static tables."""

    def __init__(
        self, spark: SparkSession, source: str, name: str, options: StreamOptions
    ):
        self.store = options.store or Store(spark, scratch_folder(spark, name))
        self._spark = spark
        self._folder = ParquetFolder(str(source))
        self._name = name
        self._options = options
        self.sources = Sources(spark, self._folder, options.current_channels)

    def read(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame with its declared schema."""
        return self._folder.stream(self._spark, table, self._options.files_per_batch)

    def run(
        self, rows: DataFrame, merge_batch: Callable[[Load, DataFrame], object]
    ) -> None:
        """Call `merge_batch` and commit for each micro-batch of `rows`, blocking until the query terminates."""
        interval = self._options.interval
        query = (
            rows.writeStream.foreachBatch(
                lambda batch_df, _: self.store.run(merge_batch, batch_df)
            )
            .option("checkpointLocation", f"{self.store.root}/_streams/{self._name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
