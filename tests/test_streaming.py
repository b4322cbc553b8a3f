"""Streaming results must match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import channel, append_file, jan, order
from tests.compare import assert_matches_sql, collect_sorted_rows
from tillhouse import streaming
from tillhouse.crosscheck import crosscheck_sql
from tillhouse.sources import Sources
from tillhouse.storage import Store
from tillhouse.streaming.orders import (
    CHANNEL_DAILY,
    CHANNEL_DAILY_ORDERS,
    count_daily_orders,
)
from tillhouse.streaming.runner import StreamOptions

STREAMED_TABLES = {
    streaming.stream_stage_sales: ["order_items"],
    streaming.stream_channel_daily: ["retail_orders"],
    streaming.stream_channel_windows: ["retail_orders"],
    streaming.stream_order_line_match: ["retail_orders", "order_items"],
    streaming.stream_corrected_revenue: ["order_changes"],
    streaming.stream_dim_channel: ["channel_snapshots"],
}


class FailAfterBatchCommit(Store):
    """Store that fails after committing a micro-batch's tables but before Spark checkpoints it, forcing a replay."""

    def run(self, job, *args, **kwargs):
        super().run(job, *args, **kwargs)
        if self.spark.streams.active:
            raise OSError("lost the cluster")


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_stream_matches_batch_after_restart_with_out_of_order_and_duplicate_rows(
    spark, store, source_dir, awkward_dir, query
):
    tables = generate_edge_case_tables()
    streamed_tables = {name: tables[name] for name in STREAMED_TABLES[query]}
    source_path = source_dir(
        **tables | {name: rows[::2] for name, rows in streamed_tables.items()}
    )
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        query(
            spark, source_path, StreamOptions(FailAfterBatchCommit(spark, store.root))
        )

    for name, rows in streamed_tables.items():
        append_file(source_path, name, rows[1::2] + rows[:20])
    result_df = query(spark, source_path, StreamOptions(store))

    assert_matches_sql(result_df, crosscheck_sql(query), awkward_dir)
    assert len(list(Path(store.root).glob("_streams/*/commits/[0-9]*"))) == 2


def test_channel_renamed_between_batches_keeps_one_row(spark, store, source_dir):
    for name in ("Web", "Online"):
        source_path = source_dir(
            retail_orders=[order(name)], channels=[channel(1, channel_name=name)]
        )
        sources = Sources(spark, source_path, current_channels=True)
        store.run(
            count_daily_orders,
            sources.table("retail_orders", *CHANNEL_DAILY_ORDERS.schema.names),
            sources,
        )
    assert collect_sorted_rows(store.read(CHANNEL_DAILY)) == [
        (jan(24), 1, "Online", 2, 20)
    ]
