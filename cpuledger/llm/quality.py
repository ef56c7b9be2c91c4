"""Document quality from simple statistics, scored by gradient-boosted trees.

Junk text gives itself away by its numbers: repeated words and lines, symbols,
capitals, odd word lengths. ``document_statistics`` measures whole texts with
Arrow and numpy. ``fit`` grows trees on histograms of the binned statistics; all
trees have the same depth and are kept as flat arrays, so that scoring walks a
whole batch down a tree in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cpuledger.llm.batches import add_columns

STATISTICS = (
    "log_words", "word_length", "length_spread", "distinct_words", "top_word", "repeated_next", "capitals", "digits",
    "symbols", "stops", "marks", "non_ascii", "lines_per_word", "repeated_lines", "short_words", "bytes_per_line",
)
_KINDS = {
    "capitals": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>{}[]\\^~=+@_/", "stops": b".,;:",
    "marks": b"!?", "non_ascii": range(192, 256), "newlines": b"\n",
}


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; null texts count as empty."""
    texts = pc.fill_null(texts, "")
    rows = len(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    ends = np.cumsum(size)
    share = {}
    for kind, members in _KINDS.items():
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        at = np.flatnonzero(table[data])
        share[kind] = np.diff(np.searchsorted(at, np.concatenate([[0], ends]))) / np.maximum(size, 1)

    split = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    coded = pc.utf8_lower(split.flatten()).dictionary_encode()
    filled = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    length = np.append(filled, 0)[code].astype(float)
    owner, code, length = owner[length > 0], code[length > 0], length[length > 0]
    words = np.bincount(owner, minlength=rows)
    some = np.maximum(words, 1)
    mean = np.bincount(owner, length, rows) / some
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, rows) / some - mean**2, 0))
    pair, times = np.unique(owner * np.int64(len(filled) + 1) + code, return_counts=True)
    top = np.zeros(rows)
    np.maximum.at(top, pair // (len(filled) + 1), times)
    distinct = np.bincount(pair // (len(filled) + 1), minlength=rows)
    again = np.bincount(owner[1:], (code[1:] == code[:-1]) & (owner[1:] == owner[:-1]), rows) if len(code) else np.zeros(rows)

    lines = pc.split_pattern(texts, "\n")
    line_owner = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
    line = lines.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.bincount(line_owner, minlength=rows)
    different = np.bincount(np.unique(line_owner * np.int64(len(line) + 1) + line) // (len(line) + 1), minlength=rows)
    return np.column_stack(
        [
            np.log1p(words), mean, spread, distinct / some, top / some, again / some, share["capitals"], share["digits"],
            share["symbols"], share["stops"], share["marks"], share["non_ascii"], n_lines / some, 1 - different / n_lines,
            np.bincount(owner, length <= 2, rows) / some, size / n_lines,
        ]
    )


@dataclass
class TreeEnsemble:
    """Trees of one depth; node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # values above it go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(values), self.start)
        rows, inner = np.arange(len(values)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, l2: float = 1.0
) -> TreeEnsemble:
    """Boost logistic loss with trees grown on histograms of the binned columns."""
    rows, columns = values.shape
    inner = 2**depth - 1
    y = np.asarray(labels, float)
    base = np.clip(y.mean() if rows else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(base / (1 - base)))
    made = TreeEnsemble(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start
    )
    if not rows:
        return made
    edges = [np.unique(np.quantile(values[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
    binned = np.column_stack([np.searchsorted(edges[c], values[:, c], "left") for c in range(columns)])
    total = np.full(rows, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for c in range(columns):
                key = (node - first) * bins + binned[:, c]
                g = np.cumsum(np.bincount(key, slope, width * bins).reshape(width, bins), axis=1)
                h = np.cumsum(np.bincount(key, curve, width * bins).reshape(width, bins), axis=1)
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + l2) + gr**2 / (hr + l2) - g[:, -1:] ** 2 / (h[:, -1:] + l2)
                gain[(h < 1) | (hr < 1)] = 0
                cut = gain[:, : len(edges[c])].argmax(axis=1) if len(edges[c]) else np.zeros(width, np.int64)
                better = (gain[np.arange(width), cut] > best) & (len(edges[c]) > 0)
                best[better] = gain[np.arange(width), cut][better]
                made.feature[t, first : first + width][better] = c
                made.threshold[t, first : first + width][better] = edges[c][cut[better]]
            node = 2 * node + 1 + (values[np.arange(rows), made.feature[t, node]] > made.threshold[t, node])
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, curve, inner + 1)
        made.leaf[t] = rate * g / (h + l2)
        total += made.leaf[t][node - inner]
    return made


def with_statistics(docs: DataFrame, text_col: str = "text", name: str = "statistics") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of each whole text as an array; a column of that name is replaced."""

    def columns(texts: pa.Array) -> dict[str, pa.Array]:
        values = document_statistics(texts)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return {name: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))}

    return add_columns(docs, text_col, f"`{name}` array<double>", lambda: columns)


def fit_on_sample(sample: DataFrame, text_col: str = "text") -> TreeEnsemble:
    """Fit on a bounded sample of documents with a ``label``; only their statistics reach the driver."""
    rows = with_statistics(sample.select(text_col, "label"), text_col).select("statistics", "label").toPandas()
    values = np.array(rows["statistics"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return fit(values, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: TreeEnsemble, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (0 to 1, higher is better) of each whole text.

    Null and empty texts are scored as texts without words. A column of that
    name is replaced; repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs, text_col, "quality double", lambda: lambda t: {"quality": pa.array(sent.value.score(document_statistics(t)))}
    )
