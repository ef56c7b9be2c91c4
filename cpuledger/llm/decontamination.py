"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search.

An item's patterns are its windows of consecutive words. The search looks at the
last two words of a possible occurrence. The shift table says how far the next
occurrence must be away, given those two words, so that most words are never
looked at. Where the shift is zero, the bucket of the two words holds the
patterns that end in them; their first word selects among them, and comparing
all words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.llm.batches import add_columns
from cpuledger.session import checkpoint_root

#: Bytes that belong to words once A-Z are lower case: digits, a-z and everything outside ASCII.
_WORD_BYTES = {*range(48, 58), *range(97, 123), *range(128, 256)}
_TO_BLANKS = bytes(b if b in _WORD_BYTES else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case."""
    return text.lower().translate(_TO_BLANKS).split()


class PatternSearch:
    """Search for patterns that all have ``size`` words."""

    def __init__(self, size: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.size, self._block = size, min(2, size)
        self._owners = patterns
        self._farthest = size - self._block + 1
        self._shift: dict[tuple[bytes, ...], int] = {}
        self._buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = {}
        for pattern in patterns:
            for end in range(self._block, size + 1):
                block = pattern[end - self._block : end]
                self._shift[block] = min(self._shift.get(block, self._farthest), size - end)
            self._buckets.setdefault(pattern[-self._block :], {}).setdefault(pattern[0], []).append(pattern)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where patterns start in ``words``, in order, with the items they belong to."""
        size, block, shift, farthest = self.size, self._block, self._shift, self._farthest
        end, total = size, len(words)
        while end <= total:
            last = tuple(words[end - block : end])
            step = shift.get(last, farthest)
            if step:
                end += step
                continue
            start = end - size
            for pattern in self._buckets[last].get(words[start], ()):
                if pattern == tuple(words[start:end]):
                    yield start, self._owners[pattern]
                    break
            end += 1


def _searches(items: list[tuple[str | None, str]], window: int) -> list[PatternSearch]:
    by_size: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text.encode())
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            owners = by_size.setdefault(size, {}).setdefault(tuple(words[start : start + size]), set())
            if item_id is not None:
                owners.add(item_id)
    return [PatternSearch(size, patterns) for size, patterns in by_size.items()]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size, one block at a time on the driver."""
    block, chars = [], 0
    for item_id, text in benchmark.toLocalIterator():
        if block and chars + len(text) > block_chars:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield block


def _covered(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = 2_000_000,
) -> DataFrame:
    """``docs`` with what their texts share with benchmark items.

    Adds ``n_words``; ``hit_spans``, the ranges of words inside any occurrence
    of ``window`` consecutive item words (of all words, for shorter items);
    ``n_hit``, the number of those words; ``hit_items``, the sorted ids, as
    strings, of the items found. Columns of those names are replaced.

    Null and empty texts have no words and no hits; items without words match
    nothing; an item without id marks words but isn't listed. The documents are
    never shuffled: each task searches for a block of at most ``block_chars``
    characters of items (or one longer item). Larger benchmarks take one pass
    over the documents for each block.
    """
    items = benchmark.select(F.col(item_id_col).cast("string"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    found = docs
    hits: list[str] = []
    for block in _blocks(items, block_chars):
        name = f"_hits_{len(hits)}"
        if hits:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
        found = _search(found, block, window, text_col, name)
        hits.append(name)
    spans, owners = (F.flatten(F.array(*[f"{name}.{part}" for name in hits])) for part in ("spans", "items"))
    found = found.withColumns(
        {
            "n_words": F.col("_hits_0.n_words"),
            "hit_spans": spans if len(hits) == 1 else _merged(spans),
            "hit_items": F.array_sort(F.array_distinct(owners)),
        }
    )
    total = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", total).drop(*hits)


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def _merged(spans: Column) -> Column:
    """Overlapping ranges of several passes joined."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def _search(docs: DataFrame, items: list[tuple[str | None, str]], window: int, text_col: str, name: str) -> DataFrame:
    kind = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
    arrow = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        searches = _searches(sent.value, window)

        def columns(texts: pa.Array) -> dict[str, pa.Array]:
            rows = []
            for text in texts.cast(pa.binary()).to_pylist():
                words = words_of(text or b"")
                spans, owners = [], set()
                for search in searches:
                    for start, ids in search.occurrences(words):
                        spans.append((start, start + search.size))
                        owners |= ids
                rows.append({"n_words": len(words), "spans": _covered(spans), "items": sorted(owners)})
            return {name: pa.array(rows, arrow)}

        return columns

    return add_columns(docs, text_col, f"`{name}` {kind}", make)
