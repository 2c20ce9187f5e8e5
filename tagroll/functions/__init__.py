"""Column expressions shared by the jobs: keys, windows, freshness, names."""

from tagroll.functions.freshness import heartbeat_age, heartbeat_is_fresh, heartbeat_state, mask_stale_value
from tagroll.functions.keys import key_equals, key_struct
from tagroll.functions.names import is_heartbeat_name, normalized_name
from tagroll.functions.time import ceil_div, epoch_ms, floor_div, window_start

__all__ = [
    "ceil_div", "epoch_ms", "floor_div", "heartbeat_age", "heartbeat_is_fresh",
    "heartbeat_state", "is_heartbeat_name", "key_equals", "key_struct",
    "mask_stale_value", "normalized_name", "window_start",
]
