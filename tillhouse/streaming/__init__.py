"""Structured Streaming equivalents of the nightly batch jobs.

Records may be duplicated or arrive weeks late, and late data must not be dropped, so no watermarks are used. To
avoid unbounded state in the state store, each micro-batch is merged into stored tables, touching only the
affected dates, and committed as one release. Merges are idempotent, which makes the result independent of batch
boundaries, arrival order and restarts.
"""

from tillhouse.streaming import channels, lines, orders
from tillhouse.streaming.channels import stream_dim_channel
from tillhouse.streaming.lines import stream_order_line_match, stream_stage_sales
from tillhouse.streaming.orders import (
    stream_channel_daily,
    stream_channel_windows,
    stream_corrected_revenue,
)

# Date-partitioned tables owned by the streams. Every micro-batch adds files, which accumulate until compaction.
DATED_TABLES = (
    channels.CHANNEL_SNAPSHOTS,
    lines.ORDER_HEADERS,
    lines.ARRIVED_LINES,
    lines.LATE_MATCHES,
    orders.CHANNEL_DAILY,
    orders.CHANNEL_WINDOWS,
    orders.CHANNEL_DAILY_ORDERS,
    orders.CHANNEL_WINDOW_ORDERS,
)

__all__ = [
    "stream_channel_daily",
    "stream_channel_windows",
    "stream_corrected_revenue",
    "stream_dim_channel",
    "stream_order_line_match",
    "stream_stage_sales",
]
