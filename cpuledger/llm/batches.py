"""Add columns to a DataFrame from Arrow batches of bounded size.

Spark hands rows to Python in batches of up to 64 MB, of which an executor holds
several copies for each task. ``add_columns`` sets ``BATCH_BYTES`` for a
session without a limit of its own. It cuts such a batch again, by the bytes of its text, and gives each
part back as soon as it is done: a task's memory depends on the longest text, not
on how many long texts lie together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PART_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, pa.Array]


def parts(batch: pa.RecordBatch, column: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of about ``part_bytes`` (texts,
    or structs with a ``text``) or as many items (lists) of ``column``, at least a row each."""
    values = batch.column(column)
    if pa.types.is_struct(values.type):
        values = values.field("text")
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand about ``BATCH_BYTES`` at once to Python, unless it has a limit of its own."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def add_columns(
    df: DataFrame, text_col: str, new: str, make: Callable[[], Callable[[pa.Array], Columns]], part_bytes: int = PART_BYTES
) -> DataFrame:
    """``df`` with the columns that ``new`` declares (as in ``"a int, b string"``).

    ``make`` runs once a task and returns the function from a text array to the
    new columns. Columns of ``df`` with the same names, in any letter case, are
    replaced.
    """
    limit_batches(df.sparkSession)
    added = StructType.fromDDL(new)
    taken = {f.name.lower() for f in added}
    kept = df.select(*[_quoted(f.name) for f in df.schema if f.name.lower() not in taken or f.name == text_col])
    out = StructType([f for f in kept.schema if f.name.lower() not in taken] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            for part in parts(batch, text_col, part_bytes):
                made = columns(part.column(text_col))
                yield pa.RecordBatch.from_arrays(
                    [made[f.name] if f.name in made else part.column(f.name) for f in out], names=out.names
                )

    return kept.mapInArrow(run, out)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def joined_lists(
    codes: np.ndarray, row_offsets: np.ndarray, values: np.ndarray, value_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For rows of codes, the values of all codes of a row one after the other.

    Code ``c`` stands for ``values[value_offsets[c]:value_offsets[c + 1]]``.
    Returns the values of all rows and the offsets of the rows in them.
    """
    lengths = np.diff(value_offsets)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(ends[-1], dtype=np.int64)
    places += np.repeat(value_offsets[:-1][codes] - ends[:-1], lengths)
    return values[places], ends[row_offsets]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list<int32> column."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def list_parts(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of an Arrow list column, nulls as empty lists."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class PieceMemory:
    """Remembers the values that ``encode`` gives for pieces of text, up to about ``limit`` pieces.

    Words recur from batch to batch; each is then encoded once. Beyond the limit
    it starts anew, so its memory stays bounded and its answers are the same.
    Pieces stay in Arrow: only what is new is ever handed on.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = 1_200_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], pa.string())
        self._values, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def rows(self, pieces: pa.Array, row_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of each row's pieces one after the other, and the offsets of the rows in them."""
        if len(self._known) > self._limit:
            self._clear()
        coded = pieces.dictionary_encode()
        own = pc.fill_null(pc.index_in(coded.dictionary, self._known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = own < 0
        if new.any():
            fresh = coded.dictionary.filter(pa.array(new))
            own[new] = len(self._known) + np.arange(len(fresh))
            values, offsets = self._encode(fresh)
            self._known = pa.concat_arrays([self._known, fresh])
            self._offsets = np.concatenate([self._offsets, offsets[1:] + self._offsets[-1]])
            self._values = np.concatenate([self._values, values.astype(np.int32)])
        codes = own[coded.indices.to_numpy(zero_copy_only=False)] if len(pieces) else np.empty(0, np.int64)
        return joined_lists(codes, row_offsets, self._values, self._offsets)
