"""Stable identifiers and run-level values.

Vertices, edges and rejects are written by separate Spark actions. A random UUID or a clock read
per row could differ between those actions and leave dangling edges, so ids here are derived from
content and keys, and a run's time is fixed once on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_key(*parts: Column) -> Column:
    """Text that is unique per combination of ``parts``: each part is length-prefixed."""
    pieces = []
    for p in parts:
        text = F.coalesce(p.cast("string"), F.lit("\u0000"))
        pieces += [F.length(text).cast("string"), F.lit(":"), text]
    return F.concat(*pieces)


def stable_uuid(*parts: Column) -> Column:
    """A name-based UUID (version 3 layout over MD5) of ``parts``: the same on every rerun and
    distinct per distinct combination of parts."""
    h = F.md5(stable_key(*parts))
    variant = F.lower(F.hex(F.lit(8) + F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4))))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def random_uuid() -> Column:
    """A fresh UUID per row and per evaluation. Never use it inside an identity."""
    return F.uuid()


def element_id(*parts: Column) -> Column:
    """A text id for an element that is not merged by content (anchors, always-created vertices)."""
    return F.sha1(F.encode(stable_key(*parts), "UTF-8"))


def run_instant(at: _dt.datetime | str | None = None) -> _dt.datetime:
    """The one instant of a run, in UTC, to the second. Pass ``at`` to make a run repeatable."""
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return at.astimezone(_dt.timezone.utc).replace(microsecond=0)


def ingest_time_property(at: _dt.datetime | str | None = None) -> Column:
    """A timestamp literal holding the run's instant, truncated to the second."""
    return F.lit(run_instant(at)).cast("timestamp")
