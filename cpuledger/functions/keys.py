"""Matching of text keys.

Keys in the feed and the lookup tables differ in letter case and trailing
spaces. Every join, grouping, filter and sort on a key compares its normalised
form: lower-cased, with trailing spaces removed. Leading spaces and accents
still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Lower-case a text key and drop its trailing spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))
