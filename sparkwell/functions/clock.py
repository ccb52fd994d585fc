"""Clock labels for batch timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_clock(ts: Column | str, pattern: str = "hh:mm:ss") -> Column:
    """Short 12-hour clock label (``hh`` is 01-12, no date, no AM/PM) in the
    session time zone, which the jobs pin to UTC."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, pattern)


def format_stamp(ts: Column | str) -> Column:
    """Sortable ``yyyyMMddHHmmss`` stamp, used to name snapshot folders."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyyMMddHHmmss")
