"""Hard negatives for contrastive training: near vectors of another label, but not too near.

For an anchor and each of its positives, the nearest rows of its own label, the
useful negatives score somewhat below the positive: far lower ones teach
nothing, and ones as high may be unlabelled positives.

Vectors are packed into R-trees by sort-tile-recursive packing: slabs along the
first coordinate are dealt to tasks, and each slab is tiled along the others
into boxes of near vectors, boxes of boxes, and so on. A box's lowest and
highest value of each coordinate bound the inner product of an anchor with
everything inside. A search keeps the boxes in a queue, best bound first, and
drops those outside the wanted scores or strictly below the worst of the best k
found. Blocks of anchors meet every tree, and each tree's best are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.session import checkpoint_root

#: Vectors in a tree, in a lowest box, and boxes in a box.
TREE_ROWS = 8_192
LEAF_ROWS = 256
FANOUT = 8
#: Anchors that are sent to a tree together.
BLOCK_ANCHORS = 256

_EXACT = 2.0**53
_HITS = "anchor_id bigint, key bigint, id bigint, score bigint"


def packed_order(vectors: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """Row numbers in tiles of ``leaf`` near rows: cut along the widest coordinate, then each cut along the next."""
    axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(vectors) else np.arange(0)

    def tiled(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or depth == len(axes):
            return [rows]
        slabs = int(np.ceil(pages ** (1 / (len(axes) - depth)) - 1e-9))
        rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        step = -(-pages // slabs) * leaf
        return [tile for at in range(0, len(rows), step) for tile in tiled(rows[at : at + step], depth + 1)]

    return np.concatenate(tiled(np.arange(len(vectors)), 0))


@dataclass
class Tree:
    """Vectors in packed order under boxes; the first level has the lowest boxes, the last one box."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        starts = np.arange(0, len(self.vectors), LEAF_ROWS)
        lows, highs = [np.minimum.reduceat(self.vectors, starts)], [np.maximum.reduceat(self.vectors, starts)]
        while len(lows[-1]) > 1:
            starts = np.arange(0, len(lows[-1]), FANOUT)
            lows.append(np.minimum.reduceat(lows[-1], starts))
            highs.append(np.maximum.reduceat(highs[-1], starts))
        self.levels = np.cumsum([0, *map(len, lows)])
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def inside(self, box: int) -> range:
        """The boxes in a box, or the rows in a lowest one."""
        level = int(np.searchsorted(self.levels, box, "right")) - 1
        if not level:
            return range(box * LEAF_ROWS, min((box + 1) * LEAF_ROWS, len(self.vectors)))
        start = int(self.levels[level - 1])
        first = start + (box - int(self.levels[level])) * FANOUT
        return range(first, min(first + FANOUT, int(self.levels[level])))


class Search:
    """Best rows of a tree for one anchor, for any number of score windows."""

    def __init__(self, tree: Tree, vector: np.ndarray):
        self._tree, self._vector = tree, vector
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        self._most = tree.high @ up + tree.low @ down
        self._least = tree.low @ up + tree.high @ down
        self._scores: dict[int, np.ndarray] = {}

    def best(self, usable: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` usable rows that score from ``low`` to ``high``: by score, then least id."""
        tree, most, least = self._tree, self._most, self._least
        ids, scores = np.empty(0, np.int64), np.empty(0)
        top = len(most) - 1
        queue = [(-most[top], top)] if most[top] >= low and least[top] <= high else []
        while queue:
            bound, box = heapq.heappop(queue)
            if len(ids) == k and -bound < scores[-1]:
                break
            inside = tree.inside(box)
            if box >= tree.levels[1]:
                for child in inside:
                    if most[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-min(most[child], high), child))
                continue
            rows = slice(inside.start, inside.stop)
            if box not in self._scores:
                self._scores[box] = tree.vectors[rows] @ self._vector
            own = self._scores[box]
            worst = scores[-1] if len(ids) == k else low
            fit = np.flatnonzero((own >= max(low, worst)) & (own <= high) & usable[rows])
            if len(fit):
                ids, scores = np.concatenate([ids, tree.ids[rows][fit]]), np.concatenate([scores, own[fit]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
        return ids, scores


def _whole(values: np.ndarray) -> np.ndarray:
    return np.clip(values, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _trees(rows: DataFrame) -> DataFrame:
    """One row per tree: ``ids``, ``labels`` and ``vectors`` in packed order, as bytes."""
    first = F.coalesce(F.try_element_at("vector", F.lit(1)), F.lit(0)).cast("double")
    placed = rows.withColumn("first", first)
    slabs = -(-placed.count() // TREE_ROWS)
    cuts = placed.approxQuantile("first", [i / slabs for i in range(1, slabs)], 0.2 / slabs) if slabs > 1 else []
    edges = np.array(cuts)

    def slab(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, ids = batch.column("first").to_numpy(), batch.column("id").to_numpy()
            # A value that fills several slabs is spread over them by id.
            low, high = np.searchsorted(edges, value, "left"), np.searchsorted(edges, value, "right")
            at = pa.array(low + ids % (high - low + 1))
            yield pa.RecordBatch.from_arrays([at, *map(batch.column, ("id", "label", "vector"))], names=["slab", "id", "label", "vector"])

    def pack(table: pa.Table) -> pa.Table:
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = packed_order(vectors)
        data = [[c[order].astype(np.int64).tobytes()] for c in (ids, labels, vectors)]
        return pa.table([pa.array(d, pa.binary()) for d in data], names=["ids", "labels", "vectors"])

    dealt = placed.mapInArrow(slab, "slab bigint, id bigint, label bigint, vector array<bigint>")
    return dealt.groupBy("slab").applyInArrow(pack, "ids binary, labels binary, vectors binary")


def _searched(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and window, the first ``k`` rows over all trees, with their ``rank``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of
    ``key``, ``low`` and ``high``.
    """
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    asked = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")
    )
    # Both sides may be large, so neither is broadcast: each part of one meets each part of the other.
    met = trees.hint("shuffle_replicate_nl").crossJoin(asked.select("anchors").coalesce(min(blocks, 64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, flat = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in ("ids", "labels", "vectors"))
                tree = Tree(ids, labels, flat.reshape(len(ids), -1).astype(float))
                yield hits(tree, batch.column("anchors")[row].as_py())

    def hits(tree: Tree, block: list[dict]) -> pa.RecordBatch:
        found = []
        for anchor in block:
            search = Search(tree, np.array(anchor["vector"], float))
            usable = (tree.ids != anchor["id"]) & ((tree.labels == anchor["label"]) == same_label)
            for window in anchor["windows"]:
                ids, scores = search.best(usable, window["low"], window["high"], k)
                found.append((np.full(len(ids), anchor["id"]), np.full(len(ids), window["key"]), ids, _whole(scores)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "key", "id", "score"])

    best = Window.partitionBy("anchor_id", "key").orderBy(F.col("score").desc(), "id")
    return met.mapInArrow(run, _HITS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """The first ``negatives`` rows for each anchor and each of its ``positives``.

    A row's score is its inner product with the anchor; higher ones come first,
    ties by smaller id. Positives are the first other rows of the anchor's label.
    Negatives have another label and score from ``low_percent`` to
    ``high_percent`` of the positive, so a positive below zero has none.

    ``vector_col`` holds whole numbers, equally many in each row (see
    :func:`cpuledger.llm.vectors.fixed_point`). Rows with a null id, label or
    vector take no part. Of rows with the same id only the one with the least
    label hash and vector does. Scores are exact up to 2^53. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    checkpoint_root(rows.sparkSession)
    named = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("own"), F.col(vector_col).alias("vector"),
        is_anchor.alias("anchor"),
    ).where("id IS NOT NULL AND own IS NOT NULL AND vector IS NOT NULL")
    row = F.struct(F.xxhash64("own").alias("label"), "vector", "anchor")
    single = named.groupBy("id").agg(F.min(row).alias("r")).select("id", "r.*").checkpoint()
    trees = _trees(single.drop("anchor")).checkpoint()
    anchors = single.where("anchor").drop("anchor")

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _searched(trees, anchors.withColumn("windows", whole), positives, True).checkpoint()
    score = F.col("score")
    window = F.struct(
        F.col("id").alias("key"),
        F.ceil(score * low_percent / 100).cast("double").alias("low"),
        F.floor(score * high_percent / 100).cast("double").alias("high"),
    )
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    far = _searched(trees, anchors.join(windows, "id"), negatives, False)
    return far.join(near.select("anchor_id", F.col("id").alias("key"), score.alias("positive_score")), ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score",
        score.alias("negative_score"),
    )
