"""Text rendering of report rows: the two CSV dialects and relabelling.

Plain dialect (the organisation reports): values joined by commas with no
quoting; null is ``NULL``; backslash becomes ``\\\\`` (first), NUL ``\\0``, tab
``\\t`` and newline ``\\n``. Commas and double quotes stay bare, so a value
holding a comma shifts later fields: the dialect is lossy by design.

Quoted dialect (the per-user job listing): every non-null value, numbers
included, in double quotes; null is ``\\N`` unquoted; inside quotes backslash
becomes ``\\\\`` (first), a double quote ``\\"``, NUL ``\\0``, and a newline is
kept after an added backslash; tabs stay.

Timestamps print as ``YYYY-MM-DD HH:MM:SS``, plus a point and six digits only
when the second has a fraction; decimals keep their scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lit_replace(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as report text (null stays null)."""
    if isinstance(dtype, T.TimestampNTZType):
        # Wall-clock text straight from the value, untouched by any time zone.
        whole = F.substring(c.cast("string"), 1, 19)
        micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint") % F.lit(1_000_000)
        return F.when(micros == 0, whole).otherwise(
            F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
        )
    if isinstance(dtype, T.TimestampType):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)
    if isinstance(dtype, T.DateType):
        return c.cast("string")
    return c.cast("string")


def plain_field(c: Column, dtype: T.DataType) -> Column:
    """One field in the plain dialect."""
    v = as_text(c, dtype)
    for old, new in (("\\", "\\\\"), ("\x00", "\\0"), ("\t", "\\t"), ("\n", "\\n")):
        v = _lit_replace(v, old, new)
    return F.coalesce(v, F.lit("NULL"))


def quoted_field(c: Column, dtype: T.DataType) -> Column:
    """One field in the quoted dialect."""
    v = as_text(c, dtype)
    for old, new in (("\\", "\\\\"), ('"', '\\"'), ("\x00", "\\0"), ("\n", "\\\n")):
        v = _lit_replace(v, old, new)
    return F.coalesce(F.concat(F.lit('"'), v, F.lit('"')), F.lit("\\N"))


def render_plain(df: DataFrame) -> Column:
    """The plain-dialect line of each row of ``df``."""
    return F.concat_ws(",", *[plain_field(F.col(f.name), f.dataType) for f in df.schema.fields])


def render_quoted(df: DataFrame) -> Column:
    """The quoted-dialect line of each row of ``df``."""
    return F.concat_ws(",", *[quoted_field(F.col(f.name), f.dataType) for f in df.schema.fields])


def relabel(c: Column, old: str, new: str) -> Column:
    """Replace every ``old`` (ASCII letters and digits, any letter case) by ``new``.

    Matches scan left to right without overlaps, also inside words, URLs and
    addresses; ``new`` is inserted exactly as given.
    """
    if not old or not old.isascii() or not old.isalnum():
        raise ValueError("the token to replace must be ASCII letters and digits")
    replacement = new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(c, F.lit(f"(?i){old}"), F.lit(replacement))
