"""Heartbeat-gated telemetry downsampling on Spark.

For each telemetry tag and tumbling window the job keeps the record that
arrived last, and when the window closes it publishes that record with its
reading blanked unless the tag's heartbeat is between zero and five minutes
old. It runs over stored history (batch) and over topics (Structured
Streaming), at one or several resolutions.
"""

from tagroll.config import (AGE_LIMIT_MS, DEFAULT_RESOLUTIONS, HEARTBEAT_NAME, KEY, ONE_MINUTE,
                            Resolution)

__all__ = ["AGE_LIMIT_MS", "DEFAULT_RESOLUTIONS", "HEARTBEAT_NAME", "KEY", "ONE_MINUTE", "Resolution"]
