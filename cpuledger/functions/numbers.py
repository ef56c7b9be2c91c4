"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str) -> Column:
    """Round a decimal amount to a whole number, exact halves away from zero.

    Spark rounds decimals with HALF_UP on the decimal value itself (2.5 gives 3,
    -2.5 gives -3), never through a binary float. Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 0).cast("bigint")
