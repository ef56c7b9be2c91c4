"""Remove passages that stand earlier in the corpus, word for word.

A window of consecutive words goes if the same words start earlier: in a
document with a lower id, or further up in the same one. Comparing windows by
shuffling them all would move many times the corpus. Instead every window has an
anchor, the four-word run in it with the lowest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so windows travel in
segments, a row for each anchor, and meet everything they can equal in one task.
There they stream past in order of document and place; no group is held. What a
batch of documents repeats within itself is settled before the shuffle, so a
passage that stands everywhere arrives once a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpuledger.llm.batches import add_columns, parts
from cpuledger.llm.shingles import mixed, word_hashes

_ANCHOR_WORDS = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEGMENTS = "anchor bigint, doc bigint, place bigint, windows binary"
_LEAST = np.iinfo(np.int64).min


def _doubled(first: np.ndarray, size: int, join) -> np.ndarray:
    """For each place, ``join`` over ``size`` consecutive values of ``first``, in steps of doubling length."""
    done, covered, step, width = None, 0, first, 1
    while True:
        if size & width:
            done = step if done is None else join(done, np.concatenate([step[covered:], step[:covered]]))
            covered += width
        width *= 2
        if width > size:
            return done
        step = join(step, np.concatenate([step[width // 2 :], step[: width // 2]]))


def _hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * _ODD + b)


def segments(texts: pa.Array, doc: np.ndarray, version: np.ndarray, window: int) -> pa.RecordBatch:
    """Rows of ``_SEGMENTS``: neighbouring windows with one anchor.

    ``place`` has the first one's start in its high half and the text's version in
    the low one: fewer columns take less disk. ``windows`` has a 64-bit hash of
    each, or only their number in 32 bits where an earlier segment of these texts
    has the same words and all of them go.
    """
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(offsets[1:][owner] - np.arange(len(words)) >= window)
    if not len(at):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in _arrow_types()], names=_NAMES)
    grams = _doubled(words, min(_ANCHOR_WORDS, window), _hashed)
    # The hash decides; of equal ones the leftmost, as its place is in the low bits.
    places = np.arange(len(words), dtype=np.uint64)
    low_bits = np.uint64((1 << 24) - 1)
    ranked = (grams & ~low_bits) | (places & low_bits)
    lowest = _doubled(ranked, window - min(_ANCHOR_WORDS, window) + 1, np.minimum)[at]
    anchor_at = at + ((lowest - at.astype(np.uint64)) & low_bits).astype(np.int64)
    hashes = _doubled(words, window, _hashed)[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    row = owner[at[first]]
    start = at[first] - offsets[row]
    anchor = grams[anchor_at[first]]
    content = mixed(np.add.reduceat(mixed(hashes) * (at - at[first].repeat(count) + 1).astype(np.uint64), first) + anchor)
    order = np.lexsort((start, doc[row], count, content))
    same = np.zeros(len(order), bool)
    same[1:] = (content[order[1:]] == content[order[:-1]]) & (count[order[1:]] == count[order[:-1]])
    group = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    head = order[group]
    gone = np.zeros(len(order), bool)
    gone[order] = same & ((doc[row[order]] != doc[row[head]]) | (start[order] != start[head]))
    data, numbers = hashes.tobytes(), count.astype(np.int32).tobytes()
    ends = (np.append(first, len(at)) * 8).tolist()
    windows = [numbers[4 * i : 4 * i + 4] if g else data[a:b] for i, (g, a, b) in enumerate(zip(gone.tolist(), ends, ends[1:]))]
    anchor = np.where(gone, mixed(anchor + doc[row].astype(np.uint64)), anchor)
    place = start << 32 | version[row].astype(np.int64) & 0xFFFFFFFF
    columns = (anchor.view(np.int64), doc[row], place, windows)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _arrow_types())], names=_NAMES)


_NAMES = ["anchor", "doc", "place", "windows"]


def _arrow_types() -> list[pa.DataType]:
    return [pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that aren't the first of their kind, from segments in order of anchor, document and start."""
    held = None  # first places of the windows of the last anchor: it may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, packed = (batch.column(i).to_numpy() for i in range(3))
        start, version = packed >> 32, packed.astype(np.int32)
        size = pc.binary_length(batch.column(3)).to_numpy()
        settled = size == 4
        filled = ~settled
        count = size.astype(np.int64) // 8
        count[settled] = np.frombuffer(b"".join(batch.column(3).filter(pa.array(settled)).to_pylist()), np.int32)
        # An anchor that stands alone has nothing to compare.
        near = np.zeros(len(anchor), bool)
        near[1:] |= anchor[1:] == anchor[:-1]
        near[:-1] |= anchor[1:] == anchor[:-1]
        near |= anchor == anchor[-1]
        if held is not None:
            near |= anchor == held[0]
        chosen = np.flatnonzero(near & filled)
        flat = np.frombuffer(b"".join(batch.column(3).take(pa.array(chosen)).to_pylist()), np.int64)
        counts = count[chosen]
        owner = np.repeat(chosen, counts)
        place = start[owner] + np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = [anchor[owner], flat, doc[owner], place]
        old = 0
        if held is not None:
            old = len(held[1])
            keys = [np.concatenate([h, k]) for h, k in zip((np.full(old, held[0]), *held[1:]), keys)]
        order = np.lexsort(keys[::-1])
        a, w, d, p = (k[order] for k in keys)
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (w[1:] != w[:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        later = np.zeros(len(order), bool)
        later[order] = (d != d[head]) | (p != p[head])
        last = new & (a == anchor[-1])
        held = (anchor[-1], w[last], d[last], p[last])
        hit = np.flatnonzero(later[old:])
        begin = np.ones(len(hit), bool)
        begin[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
        opened = np.flatnonzero(begin)
        own, from_ = owner[hit[opened]], place[hit[opened]]
        length = np.diff(np.append(opened, len(hit)))
        found = (
            np.concatenate([doc[own], doc[settled]]),
            np.concatenate([version[own], version[settled]]),
            np.concatenate([from_, start[settled]]),
            np.concatenate([from_ + length, start[settled] + count[settled]]),
        )
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, types)], names=["doc", "version", "start", "end"])


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by a blank.

    A word goes if it is in any run of ``window`` words that also starts earlier:
    in a document with a lower id, or earlier in its own. Runs are judged on the
    whole input. Null and empty texts have no words; null ids come first. Rows
    with the same id are versions of one document, so neither is earlier at the
    same place; repeated rows keep the same words. Columns of the names added
    are replaced.
    """
    identity = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LEAST))
    keyed = docs.withColumns({"_doc": identity, "_version": F.hash(text_col)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                yield segments(part.column("text"), part.column("doc").to_numpy(), part.column("version").to_numpy(), window)

    rows = keyed.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), F.col(text_col).alias("text"))
    dealt = rows.mapInArrow(cut, _SEGMENTS).repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
    ranges = dealt.mapInArrow(_later, "doc bigint, version int, start int, end int")
    by_doc = ranges.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("_gone"))
    joined = keyed.join(by_doc, (F.col("_doc") == F.col("doc")) & (F.col("_version") == F.col("version")), "left")
    # One column holds text and ranges, so that both reach the same function.
    both = joined.withColumn("_both", F.struct(F.col(text_col).alias("text"), F.col("_gone").alias("gone")))
    return _without(both.drop("_doc", "_version", "doc", "version", "_gone"), text_col, window)


def _without(docs: DataFrame, text_col: str, window: int) -> DataFrame:
    blanks = " \t\n\v\f\r"

    def kept(text: str | None, gone: list[dict[str, int]] | None) -> tuple[int, int, str]:
        words = [w for w in (text or "").translate(dict.fromkeys(map(ord, blanks), " ")).split(" ") if w]
        if not gone:
            return len(words), 0, " ".join(words)
        left = np.ones(len(words), bool)
        for r in gone:
            left[r["start"] : r["end"] + window - 1] = False
        return len(words), int((~left).sum()), " ".join(words[i] for i in np.flatnonzero(left))

    def columns(both: pa.StructArray) -> dict[str, pa.Array]:
        rows = [kept(t, g) for t, g in zip(both.field("text").to_pylist(), both.field("gone").to_pylist())]
        n_words, n_removed, texts = zip(*rows)
        return {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(texts, pa.string())}

    return add_columns(docs, "_both", "n_words bigint, n_removed bigint, kept_text string", lambda: columns).drop("_both")
