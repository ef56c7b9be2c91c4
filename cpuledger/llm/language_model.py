"""Log probability of texts under a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair was seen among the pairs with that first word, how often the word was seen
at all, and the same for every word. How far the pair counts can be trusted
depends on how often the first word was seen, so each frequency bucket of it has
weights of its own. They are learnt by expectation-maximisation on held-out
counts: every training document in turn is judged by the counts of all others,
its own deleted.

Counts grow with the corpus, so no task and no broadcast holds them. Texts are
dealt into chunks; a chunk asks each shard of the count table once for every
distinct word and pair in it, together with its own counts, and the shards
answer with totals. The answers meet the chunk's texts again in the same
shuffle, so texts travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.llm.batches import list_parts, parts
from cpuledger.llm.shingles import mixed, word_hashes
from cpuledger.session import work_dir

#: Characters of text in a chunk, and of all texts for each shard of the count table.
CHUNK_CHARS = 4_000_000
SHARD_CHARS = 12_000_000

_END = np.uint64(0x6A09E667F3BCC908)
_PAIR_BITS = 48  # of a pair's hash; words keep all 64
_STEPS = 4  # bins an octave in which held-out estimates are gathered
_EM_ROUNDS = 60

_REQUESTS = "shard int, chunk bigint, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWERS = "chunk bigint, shard int, word_totals binary, pair_totals binary, new_words bigint"
_COUNTED = (
    "id bigint, training boolean, word_counts array<bigint>, pair_counts array<bigint>, "
    "new_words bigint, cells array<int>, cell_sizes array<bigint>"
)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, their lowest bytes first, then the next ones, as far as the largest needs.

    The higher bytes of mostly small numbers are mostly zeros, which compress to little.
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    width = -(-int(values.max()).bit_length() // 8) if len(values) else 0
    return bytes([width]) + planes[:width].tobytes() + bytes(0 if width else len(values))


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0] or 1, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, : len(planes)] = planes.T
    return whole.view("<i8").ravel()


def _packed_set(hashes: np.ndarray) -> bytes:
    """Sorted distinct hashes as the gaps between them, which are smaller."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_set(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


class _Chunk:
    """Tokens of some texts: distinct words and pairs, and which of them stand where."""

    def __init__(self, texts: pa.ChunkedArray):
        words, offsets = word_hashes(texts.combine_chunks(), lower=True)
        tokens = np.insert(words, offsets[1:], _END)
        self.offsets = offsets + np.arange(len(offsets))
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        pairs = mixed(np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens)
        pairs >>= np.uint64(64 - _PAIR_BITS)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.follows = np.ones(len(tokens), bool)  # a text's first token has no pair
        self.follows[self.offsets[:-1]] = False
        self.pairs, found = np.unique(pairs[self.follows], return_inverse=True)
        self.pair = np.full(len(tokens), len(self.pairs))
        self.pair[self.follows] = found


def _requests(shards: int):
    """Rows of ``_REQUESTS`` for a chunk: its distinct words and pairs, and how often training texts have them."""

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found = _Chunk(table.column("text"))
        learnt = table.column("training").to_numpy()[found.owner].astype(np.int64)
        word_counts = np.bincount(found.word, learnt, len(found.words)).astype(np.int64)
        pair_counts = np.bincount(found.pair, learnt, len(found.pairs) + 1).astype(np.int64)
        rows = []
        for shard, (w, p) in enumerate(_dealt(found, shards)):
            words, pairs = found.words[w], found.pairs[p]
            if len(words) or len(pairs):
                rows.append((shard, key[0].as_py(), _packed_set(words), _packed(word_counts[w]), _packed_set(pairs), _packed(pair_counts[p])))
        types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        names = ["shard", "chunk", "words", "word_counts", "pairs", "pair_counts"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return ask


def _dealt(found: _Chunk, shards: int) -> Iterator[tuple[slice, slice]]:
    """For each shard, which words and which pairs of a chunk fall in its range of hashes."""

    def ranges(hashes: np.ndarray, bits: int) -> Iterator[slice]:
        edges = [(k << bits) // shards for k in range(1, shards)]
        cuts = np.searchsorted(hashes, np.array(edges, np.uint64)).tolist()
        return map(slice, [0, *cuts], [*cuts, len(hashes)])

    return zip(ranges(found.words, 64), ranges(found.pairs, _PAIR_BITS))


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each list of hashes their totals over all lists, and how many seen ones it is the first to have."""
    distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    cuts = np.cumsum([len(h) for h in hashes])
    new = np.bincount(np.searchsorted(cuts, first[totals > 0], "right"), minlength=len(hashes))
    return np.split(totals[place], cuts[:-1]), new


def _answers(table: pa.Table) -> pa.Table:
    """Rows of ``_ANSWERS`` for the requests to one shard."""
    rows = table.to_pylist()
    words, new = _summed([_unpacked_set(r["words"]) for r in rows], [_unpacked(r["word_counts"]) for r in rows])
    pairs, _ = _summed([_unpacked_set(r["pairs"]) for r in rows], [_unpacked(r["pair_counts"]) for r in rows])
    columns = (
        pa.array([r["chunk"] for r in rows], pa.int64()),
        pa.array([r["shard"] for r in rows], pa.int32()),
        pa.array(map(_packed, words), pa.binary()),
        pa.array(map(_packed, pairs), pa.binary()),
        pa.array(new, pa.int64()),
    )
    return pa.table(columns, names=["chunk", "shard", "word_totals", "pair_totals", "new_words"])


def _bucket(context: np.ndarray) -> np.ndarray:
    """Frequency bucket of a first word: 0 if unseen, then one for each doubling."""
    return np.frexp(context.astype(float))[1]


def _bins(values: np.ndarray) -> np.ndarray:
    """Positive values in bins, ``_STEPS`` an octave around 1; 0 stays 0."""
    with np.errstate(divide="ignore"):
        return np.where(values > 0, np.clip(np.rint(_STEPS * np.log2(values)), -254, 255) + 256, 0).astype(np.int64)


def _without_own(found: _Chunk, at: np.ndarray, kind: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``totals`` of the tokens ``at``, less what their own text adds to them."""
    _, place, own = np.unique(found.owner[at] * (len(kind) + 1) + kind[at], return_inverse=True, return_counts=True)
    return np.maximum(totals[at] - own[place], 0)


def _counted(shards: int):
    """Rows of ``_COUNTED`` for a chunk from its texts and the answers to its requests.

    What concerns the chunk as a whole stands in its first row: the words first
    counted in it, and the held-out tokens in cells of equal estimates.
    """

    def count(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table([pa.array([], t) for t in types], names=names)
        found = _Chunk(texts.column("text"))
        word_totals, pair_totals = np.zeros(len(found.words), np.int64), np.zeros(len(found.pairs) + 1, np.int64)
        places = list(_dealt(found, shards))
        new_words = 0
        for row in answers.to_pylist():
            words, pairs = places[row["shard"]]
            word_totals[words] = _unpacked(row["word_totals"])
            pair_totals[pairs] = _unpacked(row["pair_totals"])
            new_words += row["new_words"]
        of_word, of_pair = word_totals[found.word], pair_totals[found.pair]

        at = np.flatnonzero(texts.column("training").to_numpy()[found.owner])
        word, pair = _without_own(found, at, found.word, of_word), _without_own(found, at, found.pair, of_pair)
        before = np.concatenate([[0], word[:-1]]) if len(word) else word
        before = np.where(found.follows[at], before, 0)
        share = np.where(before > 0, pair / np.maximum(before, 1), 0.0)
        cells, sizes = np.unique((_bucket(before) << 18) | (_bins(share) << 9) | _bins(word), return_counts=True)

        rows, offsets = texts.num_rows, pa.array(found.offsets.astype(np.int32))
        once = pa.array([0, *[len(cells)] * rows], pa.int32())
        return pa.table(
            [
                texts.column("id").combine_chunks(),
                texts.column("training").combine_chunks(),
                pa.ListArray.from_arrays(offsets, pa.array(of_word)),
                pa.ListArray.from_arrays(offsets, pa.array(of_pair)),
                pa.array([new_words] + [0] * (rows - 1), pa.int64()),
                pa.ListArray.from_arrays(once, pa.array(cells.astype(np.int32))),
                pa.ListArray.from_arrays(once, pa.array(sizes.astype(np.int64))),
            ],
            names=names,
        )

    names = ["id", "training", "word_counts", "pair_counts", "new_words", "cells", "cell_sizes"]
    types = (pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
    return count


def learn_weights(cells: np.ndarray, sizes: np.ndarray, tokens: int, vocabulary: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates (columns) for each frequency bucket, by expectation-maximisation.

    A bucket without held-out tokens gets those of the next lower one.
    """
    bucket, share, word = cells >> 18, cells >> 9 & 511, cells & 511
    value = lambda bins: np.where(bins > 0, 2.0 ** ((bins - 256) / _STEPS), 0.0)
    estimates = np.column_stack([value(share), value(word) / max(tokens, 1), np.full(len(cells), 1 / (vocabulary + 1))])
    weights = np.zeros((65, 3))
    last = np.array([0.0, 0.0, 1.0])
    for b in range(len(weights)):
        own = bucket == b
        if own.any():
            last = np.array([0.0, 0.5, 0.5]) if b == 0 else np.full(3, 1 / 3)
            for _ in range(_EM_ROUNDS):
                parts = estimates[own] * last
                taken = (parts / parts.sum(axis=1, keepdims=True) * sizes[own, None]).sum(axis=0)
                # One token for the uniform estimate: no word may become impossible.
                taken[2] += 1
                last = taken / taken.sum()
        weights[b] = last
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text, by a model learnt from the rows where ``training`` holds.

    One row per row of ``docs``: ``id_col`` (a whole number), ``training``,
    ``n_tokens`` (words between blanks, A-Z lower-cased, and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (single
    words only, 0.1 added to each count) and ``score``. Null and empty texts are
    one end. A null ``training`` counts as false. Repeated rows stay and count
    each time. Without training texts all words are unseen. Other columns of
    ``docs`` are left out, as texts have to be shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, shards = 1 + chars // CHUNK_CHARS, 1 + chars // SHARD_CHARS
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    requests = dealt.groupBy("chunk").applyInArrow(_requests(shards), _REQUESTS)
    answers = requests.groupBy("shard").applyInArrow(_answers, _ANSWERS)
    folder = work_dir(spark, "word_counts")
    together = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    together.applyInArrow(_counted(shards), _COUNTED).write.option("compression", "zstd").parquet(folder)
    counted = spark.read.parquet(folder)

    total = counted.agg(
        F.coalesce(F.sum(F.when(F.col("training"), F.size("word_counts"))), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum("new_words"), F.lit(0)).alias("vocabulary"),
    ).first()
    held_out = (
        counted.where("size(cells) > 0")
        .select(F.explode(F.arrays_zip("cells", "cell_sizes")).alias("c"))
        .groupBy("c.cells")
        .agg(F.sum("c.cell_sizes").alias("n"))
        .toPandas()
    )
    weights = learn_weights(held_out["cells"].to_numpy(np.int64), held_out["n"].to_numpy(np.int64), total.tokens, total.vocabulary)
    return _scores(counted, id_col, total.tokens, total.vocabulary, weights)


def _scores(counted: DataFrame, id_col: str, tokens: int, vocabulary: int, weights: np.ndarray) -> DataFrame:
    def scored(rows: pa.RecordBatch) -> pa.RecordBatch:
        word, offsets = list_parts(rows.column("word_counts"))
        pair, starts = list_parts(rows.column("pair_counts"))[0], offsets[:-1]
        before = np.concatenate([[0], word[:-1]])
        before[starts] = 0
        mix = weights[_bucket(before)]
        p = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (vocabulary + 1)
        base = np.log10((word + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        columns = [
            rows.column("id"),
            rows.column("training"),
            pa.array(np.diff(offsets)),
            pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
            pa.array(np.full(rows.num_rows, tokens, np.int64)),
            pa.array(np.add.reduceat(base, starts)),
            pa.array(np.add.reduceat(np.log10(p), starts)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(scored, parts(batch, "word_counts"))

    names = [id_col, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = ("bigint", "boolean", "bigint", "bigint", "bigint", "double", "double")
    chosen = counted.select("id", "training", "word_counts", "pair_counts")
    return chosen.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
