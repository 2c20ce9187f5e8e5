"""Heartbeat freshness: the test that decides whether a reading is published."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS


def heartbeat_age(now, hb_ts: Column) -> Column:
    """Age in ms; null where it does not fit a 64-bit integer."""
    now = now if isinstance(now, Column) else F.lit(now)
    return F.try_subtract(now.cast("bigint"), hb_ts)


def heartbeat_is_fresh(now, hb_ts: Column, deleted: Column | None = None,
                       limit_ms: int = AGE_LIMIT_MS) -> Column:
    """True when a live heartbeat is between 0 and limit_ms old at `now`.

    Both ends are inclusive. A missing, deleted or timeless heartbeat, or one
    from the future, is not fresh; the result is never null.
    """
    now = now if isinstance(now, Column) else F.lit(now)
    ok = hb_ts.between(now - limit_ms, now)
    if deleted is not None:
        ok = ok & ~F.coalesce(deleted, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def heartbeat_state(present: Column, deleted: Column, now, hb_ts: Column,
                    limit_ms: int = AGE_LIMIT_MS) -> Column:
    """Why a row was or was not masked: none, deleted, unknown, future, stale or fresh."""
    now = now if isinstance(now, Column) else F.lit(now)
    return (F.when(~present, F.lit("none"))
            .when(deleted, F.lit("deleted"))
            .when(hb_ts.isNull(), F.lit("unknown"))
            .when(hb_ts > now, F.lit("future"))
            .when(hb_ts < now - limit_ms, F.lit("stale"))
            .otherwise(F.lit("fresh")))


def mask_stale_value(value: Column, fresh: Column) -> Column:
    """The reading when the heartbeat is fresh, else null."""
    return F.when(fresh, value)
