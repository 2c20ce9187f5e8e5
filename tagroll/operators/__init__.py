"""DataFrame-to-DataFrame steps of the downsampling job."""

from tagroll.operators.heartbeat import (heartbeat_asof, join_current_heartbeat, last_heartbeat_rows,
                                         latest_heartbeat)
from tagroll.operators.lateness import attach_close_state, close_table, stream_time_before
from tagroll.operators.latest import PAYLOAD, latest_per_window
from tagroll.operators.records import dedupe_records, drop_heartbeats
from tagroll.operators.sizing import broadcast_if_small
from tagroll.operators.windows import tumbling_window, with_resolutions

__all__ = [
    "PAYLOAD", "attach_close_state", "broadcast_if_small", "close_table", "dedupe_records",
    "drop_heartbeats", "heartbeat_asof", "join_current_heartbeat", "last_heartbeat_rows",
    "latest_heartbeat", "latest_per_window", "stream_time_before", "tumbling_window",
    "with_resolutions",
]
