"""Report periods.

A period is given as two dates (meaning midnight) or full timestamps. A job lies
inside it when it starts at or after the start and ends at or before the end:
containment, not overlap, with nothing prorated. Null times are never inside.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOUND = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")


def parse_bound(text: str) -> _dt.datetime:
    """Validate a period bound and return it as a naive datetime.

    Raises ``ValueError`` for anything but ``YYYY-MM-DD`` or
    ``YYYY-MM-DD HH:MM:SS[.ffffff]`` naming a real calendar instant.
    """
    if not isinstance(text, str) or not _BOUND.match(text):
        raise ValueError(f"malformed date: {text!r}")
    if len(text) == 10:
        return _dt.datetime.strptime(text, "%Y-%m-%d")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return _dt.datetime.strptime(text, fmt)


def check_period(start: str, end: str) -> None:
    """Reject a period whose bounds are not well-formed dates or timestamps."""
    parse_bound(start)
    parse_bound(end)


def bound(text: str) -> Column:
    """A validated bound as a wall-clock ``timestamp_ntz`` literal."""
    value = parse_bound(text)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wall_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock ``timestamp_ntz``.

    Computed from the value's own date and clock fields, so no session time
    zone takes part (Spark's timestamp arithmetic on ``timestamp_ntz`` passes
    values through the session zone, which moves wall-clock times that fall in
    a daylight-saving gap).
    """
    days = F.datediff(c.cast("date"), F.lit(_dt.date(1970, 1, 1)))
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days.cast("bigint") * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def from_wall_micros(x: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` lying ``x`` microseconds after 1970-01-01."""
    day_us = F.lit(86_400_000_000)
    days = F.floor(x / day_us)
    rest = x - days * day_us
    day = F.date_add(F.lit(_dt.date(1970, 1, 1)), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / F.lit(3_600_000_000)).cast("int"),
        F.pmod((rest / F.lit(60_000_000)).cast("bigint"), F.lit(60)).cast("int"),
        (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def as_utc(c: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` read as if it were UTC, as a zoned timestamp."""
    return F.timestamp_micros(wall_micros(c))


def micros_between(a: Column, b: Column) -> Column:
    """Microseconds from wall-clock time ``a`` to ``b`` (negative if ``b`` is earlier)."""
    return wall_micros(b) - wall_micros(a)


def hour_floor(c: Column) -> Column:
    """The clock hour a wall-clock timestamp falls in."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def in_period(start: str, end: str, start_col: str = "start_ts", end_col: str = "end_ts") -> Column:
    """Predicate: the job lies wholly inside ``[start, end]``, bounds included."""
    return (F.col(start_col) >= bound(start)) & (F.col(end_col) <= bound(end))
