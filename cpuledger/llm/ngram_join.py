"""Exact similarity join of documents on their sets of word n-grams, down to groups of linked documents.

Two sets link if their Jaccard similarity reaches a threshold. The join never
looks at all pairs:

* Equal sets are one set from the start, so copies cost nothing.
* Index lists. Sets of similar size are cut into the same parts of the hash
  range, more parts than the elements in which two linked sets can differ; so
  linked sets have equal parts. The hash of a part, its position included, is a
  list of the index. Short sets are in a list for each two of their first
  elements instead. Lists with a single set, nearly all of them, end in the one
  shuffle of the index.
* Candidates. Sets that meet in short lists are compared only if they share as
  many as linked sets must. Long lists, of common phrases or of many near copies,
  give links to one member, not pairs; each set leaves out its longest lists, as
  many as it can without losing a link. So chance matches don't chain sets into
  ever larger clusters as the corpus grows.
* Candidates that hang together are compared in blocks of bounded size. In large
  clusters each set meets the first one before all others; two sets that link to
  it need no comparison. Blocks too far apart in set size are skipped as well.
* Within two blocks, the answers for one set are computed first. Near copies
  differ from it in few elements, and their overlaps follow from those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.llm.batches import add_columns
from cpuledger.llm.shingles import mixed, shingle_sets
from cpuledger.operators.joins import maybe_among
from cpuledger.plans.graph import connected_components
from cpuledger.session import checkpoint_root

#: Least ratio of the set sizes at which two neighbouring size classes begin.
_CLASS_RATIO = 1.5
#: Largest of the short sets, which are indexed by pairs of elements.
SHORT_SET = 64
#: Common elements by whose pairs linked short sets are found.
FIRST_COMMON = 5
#: Most sets of an index list that are all paired with each other.
SHORT_LIST = 8
#: Shingles, and sets, in a block of sets that are compared with another block in memory.
BLOCK_SHINGLES = 100_000
BLOCK_SETS = 1_000
#: Columns of the 0/1 matrices that overlaps are counted with.
_MATRIX_COLUMNS = 1_024


def _most_different(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The most elements in only one of two linked sets of ``a`` and ``b`` elements."""
    return ((100 - percent) * (a + b)) // (100 + percent)


def _size_classes(percent: int) -> np.ndarray:
    """Lowest set size of each class. Sets that can link are in the same class or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, int(lows[-1] * _CLASS_RATIO), lows[-1] * 100 // percent))
    return np.array(lows, np.int64)


def _pair_hashes(elements: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The index lists of a set that can link to a short one, each two of its first elements, and how many it must share.

    Linked sets share so many elements that the first ``FIRST_COMMON`` of these
    are among the first ones of both. Sets that link with a single common element
    are tiny and have a list for each of theirs.
    """
    size = len(elements)
    overlap = -(-percent * size // 100)
    common = min(FIRST_COMMON, overlap)
    first = elements[: size - overlap + common]
    a, b = np.triu_indices(len(first), 1)
    pairs = mixed(first[a] + mixed(first[b]))
    if 1 < 100 // percent >= size:
        pairs = np.concatenate([pairs, mixed(elements)])
    return pairs, max(1, common * (common - 1) // 2)


def part_hashes(elements: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index lists that each set is in, the offsets of the sets in them, and how many it must share.

    The last two bits of a list tell its kind: 0 and 1 are the two size classes
    of a set, 2 the lists of short sets. A set that links to another in a size
    class shares at least as many lists with it as it has parts beyond the
    elements in which they can differ. The third result has a column for each
    kind.

    A set is in the lists of its own size class, and in those of the next one if
    a larger set there can link to it. Parts without elements count only for sets
    that have too few others to be sure of an equal one.
    """
    lows = _size_classes(percent)
    sizes = np.diff(offsets)
    own = np.searchsorted(lows, sizes, "right") - 1
    largest = 100 * sizes // percent
    keys, owners = [], []
    needed = np.full((len(sizes), 3), np.iinfo(np.int32).max, np.int64)
    for i in np.flatnonzero((sizes > 0) & (sizes <= 100 * SHORT_SET // percent)):
        pairs, needed[i, 2] = _pair_hashes(elements[offsets[i] : offsets[i + 1]], percent)
        keys.append(_marked(pairs, 2))
        owners.append(np.full(len(pairs), i))
    for up in (0, 1):
        chosen = np.flatnonzero((sizes > SHORT_SET) & ((up == 0) | (largest >= lows[np.minimum(own + 1, len(lows) - 1)])))
        if not len(chosen):
            continue
        level = own[chosen] + up
        top = lows[level + 1] - 1
        most = _most_different(top, top, percent)
        parts = most + 1 + most // 8
        counts = sizes[chosen]
        allowed = _most_different(counts, np.minimum(top, largest[chosen]), percent)
        owner = np.repeat(np.arange(len(chosen)), counts)
        places = np.arange(counts.sum()) + np.repeat(offsets[:-1][chosen] - np.cumsum(counts) + counts, counts)
        values = elements[places]
        part = ((values >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        start = np.ones(len(part), bool)
        start[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(start)
        content = np.add.reduceat(mixed(values), first) if len(first) else np.empty(0, np.uint64)
        key = mixed(content + mixed((part[first] << 8 | level[owner[first]]).astype(np.uint64)))
        keys.append(_marked(key, level[owner[first]] & 1))
        owners.append(chosen[owner[first]])
        filled = np.bincount(owner[first], minlength=len(chosen))
        needed[chosen, level & 1] = np.maximum(filled - allowed, 1)
        for i in np.flatnonzero(filled <= allowed):
            missing = np.setdiff1d(np.arange(parts[i]), part[first][owner[first] == i])
            keys.append(_marked(mixed(mixed((missing << 8 | level[i]).astype(np.uint64))), level[i] & 1))
            owners.append(np.full(len(missing), chosen[i]))
    if not keys:
        return np.empty(0, np.uint64), np.zeros(len(sizes) + 1, np.int64), needed
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1)), needed


def _marked(keys: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
    """48 bits of ``keys``, the last two telling the kind: a chance match is only one more candidate."""
    return keys >> np.uint64(18) << np.uint64(2) | np.asarray(kind).astype(np.uint64)


def _big_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _set_ids(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements), dtype=np.uint64)])
    return mixed(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def with_sets(docs: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """``docs`` with ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones) and how many lists a
    set must share to link to another, ``need`` by the kind of the lists."""

    def columns(texts: pa.Array) -> dict[str, pa.Array]:
        elements, offsets = shingle_sets(texts, size)
        needed = part_hashes(elements, offsets, percent)[2]
        sizes = np.diff(offsets)
        return {
            "n_shingles": pa.array(sizes),
            "set_id": pa.array(_set_ids(elements, offsets).view(np.int64), mask=sizes == 0),
            "need": _big_lists(needed.ravel(), np.arange(len(sizes) + 1) * 3),
        }

    return add_columns(docs, text_col, "n_shingles bigint, set_id bigint, need array<bigint>", lambda: columns)


def _met(lists: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
    """What whole index lists, sorted and with their sets sorted, say about their sets (see :func:`shared_lists`)."""
    new = np.ones(len(lists), bool)
    new[1:] = (lists[1:] != lists[:-1]) | (sets[1:] != sets[:-1])
    lists, sets = lists[new], sets[new]
    starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
    lengths = np.diff(np.append(starts, len(lists)))
    members = np.repeat(lengths, lengths)
    long = members > SHORT_LIST
    found = [(sets[long], sets[long], lists[long], members[long])]
    short = (members > 1) & ~long
    lists, sets = lists[short], sets[short]
    for step in range(1, SHORT_LIST):
        one = np.flatnonzero(lists[step:] == lists[:-step])
        found.append((sets[one + step], sets[one], lists[one] & 3, np.zeros(len(one), np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["x", "y", "list", "members"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_met` for sorted batches of ``list`` and ``set_id``, which may cut a list."""
    open_lists, open_sets = [], []
    for batch in batches:
        lists, sets = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(lists):
            continue
        cut = np.searchsorted(lists, lists[-1])
        if cut or (open_lists and open_lists[-1][-1] != lists[-1]):
            yield _met(np.concatenate([*open_lists, lists[:cut]]), np.concatenate([*open_sets, sets[:cut]]))
            open_lists, open_sets = [], []
        rest = np.unique(sets[cut:])
        open_lists.append(np.full(len(rest), lists[-1]))
        open_sets.append(rest)
    if open_lists:
        yield _met(np.concatenate(open_lists), np.concatenate(open_sets))


def shared_lists(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Which sets meet in the index: ``x``, ``y``, ``list``, ``members`` and ``shared``.

    Short lists give pairs of sets, with the number of lists ``shared`` of a kind
    (then ``list`` is the kind, ``members`` 0). Long lists give a row for each of
    their sets. Lists with a single set give none. ``texts`` has a column
    ``text``. The index is shuffled here and never stored.
    """

    def columns(texts: pa.Array) -> dict[str, pa.Array]:
        elements, offsets = shingle_sets(texts, size)
        lists, list_offsets, _ = part_hashes(elements, offsets, percent)
        return {"set_id": pa.array(_set_ids(elements, offsets).view(np.int64)), "lists": _big_lists(lists, list_offsets)}

    entries = add_columns(texts, "text", "set_id bigint, lists array<bigint>", lambda: columns).select(F.explode("lists").alias("list"), "set_id")
    ordered = entries.repartition("list").sortWithinPartitions("list", "set_id")
    met = ordered.mapInArrow(_meetings, "x bigint, y bigint, list bigint, members bigint")
    return met.groupBy("x", "y", "list", "members").agg(F.count(F.lit(1)).alias("shared"))


def candidates(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all sets that can link, from what :func:`shared_lists` gives.

    Two linked sets share as many lists as either needs. Either they share so
    many short ones that the long lists of neither can make up for the rest, or
    they share a long one that is left when each drops its longest lists, one
    fewer than it needs.
    """
    needs = sets.where("set_id IS NOT NULL").select(F.col("set_id").alias("x"), "n_shingles", "need").dropDuplicates(["x"])
    long = met.where("members > 0").select("x", "list", "members", F.expr("cast(list & 3 AS int)").alias("kind"))
    longest = Window.partitionBy("x", "kind").orderBy(F.desc("members"), "list")
    left = long.withColumn("place", F.row_number().over(longest)).join(needs, "x").where("place >= need[kind]")
    stars = left.select("x", F.min("x").over(Window.partitionBy("list")).alias("y")).where("x != y")

    counts = long.groupBy("x").agg(F.array(*[F.count_if(F.col("kind") == k) for k in range(3)]).alias("long"))
    least = F.expr("transform(need, (n, k) -> greatest(1, n - coalesce(long[k], 0)))")
    one = needs.join(counts, "x", "left").select("x", F.col("n_shingles").alias("size_x"), least.alias("least_x"))
    two = one.toDF("y", "size_y", "least_y")
    pairs = met.where("members = 0").join(one, "x").join(two, "y")
    enough = pairs.where("shared >= greatest(least_x[list], least_y[list])")
    near = enough.where(100 * F.least("size_x", "size_y") >= percent * F.greatest("size_x", "size_y"))
    return stars.unionByName(near.select("x", "y")).distinct()


def _matrices(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Iterator[np.ndarray]:
    """The 0/1 matrix with ones at ``rows``, ``columns``, a few columns at a time."""
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, width, _MATRIX_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + _MATRIX_COLUMNS])
        piece = np.zeros((height, min(_MATRIX_COLUMNS, width - start)), np.float32)
        piece[rows[low:high], columns[low:high] - start] = 1
        yield piece


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the lowest number of a set that it hangs together with through links from ``left`` to ``right``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    hub = np.zeros(column.max() + 1, bool)
    hub[column[owner == 0]] = True
    # Overlap of a and b = |a & hub| + |b & hub| - |hub| + the overlap of their signed differences from the hub.
    shared = np.bincount(owner, hub[column], len(sets)).astype(np.int64)
    overlap = shared[left][:, None] + shared[right][None, :] - sizes[0]
    extra = ~hub[column]
    place = np.cumsum(hub) - 1
    for present in _matrices(owner[~extra], place[column[~extra]], len(sets), int(hub.sum())):
        absent = 1 - present
        absent = absent[:, absent.sum(axis=0) > 1]
        overlap += np.rint(absent[left] @ absent[right].T).astype(np.int64)
    extra &= (np.bincount(column[extra], minlength=len(hub)) > 1)[column]
    names, new = np.unique(column[extra], return_inverse=True)
    for added in _matrices(owner[extra], new, len(sets), len(names)):
        overlap += np.rint(added[left] @ added[right].T).astype(np.int64)
    union = sizes[left][:, None] + sizes[right][None, :] - overlap
    link = 100 * overlap >= percent * union
    label = np.arange(len(sets))
    while True:
        before = label.copy()
        low = np.where(link, label[right][None, :], len(sets)).min(axis=1)
        np.minimum.at(label, left, low)
        low = np.where(link, label[left][:, None], len(sets)).min(axis=0)
        np.minimum.at(label, right, low)
        if (label == before).all():
            return label


def _linked_pairs(dealt: DataFrame, percent: int) -> DataFrame:
    """Links ``x``, ``y`` between the sets of side 0 and side 1 (2: both) of each ``pair``, a spanning few."""

    def links(rows: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        side, ids = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        if len(rows) < 2 or not len(left) or not len(right):
            return ids[:0], ids[:0]
        label = linked([np.frombuffer(r[2], np.uint64) for r in rows], left, right, percent)
        joined = label != np.arange(len(rows))
        return ids[joined], ids[label[joined]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            for pair, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if pair != current:
                    found.append(links(rows)) if len(rows) > 1 else None
                    current, rows = pair, []
                rows.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["x", "y"])
        if len(rows) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in links(rows)], names=["x", "y"])

    ordered = dealt.select("pair", "side", "set_id", "elements").repartition("pair").sortWithinPartitions("pair", "side", "set_id")
    return ordered.mapInArrow(run, "x bigint, y bigint")


def _blocks_full() -> Column:
    return F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)


def _first_places(clusters: DataFrame) -> DataFrame:
    """``clusters`` (``cluster``, ``set_id``, ``n_shingles``) with ``places`` (``pair``, ``side``) of the first comparison.

    All sets of a cluster meet if they fit in a block. In a ``large`` one each set
    meets the cluster's first: those that link to it hang together and needn't be
    compared with each other. In a group of near copies that is nearly all of them.
    """
    whole = clusters.groupBy("cluster").agg(F.ceil(_blocks_full()).cast("int").alias("chunks"), F.min("set_id").alias("first"))

    def place(chunk: Column, side: int) -> Column:
        return F.struct(F.xxhash64("cluster", chunk).alias("pair"), F.lit(side).alias("side"))

    own = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    places = (
        F.when(F.col("chunks") <= 1, F.array(place(F.lit(0), 2)))
        .when(F.col("set_id") == F.col("first"), F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: place(c, 0)))
        .otherwise(F.array(place(own, 1)))
    )
    return clusters.join(whole, "cluster").withColumns({"places": places, "large": F.col("chunks") > 1}).drop("chunks", "first")


def _later_places(clusters: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``set_id``, ``pair`` and ``side`` of what the first ``links`` leave open in large ``clusters``.

    Blocks of sets that are near in size meet, unless all sets of both hang
    together already.
    """
    level = F.floor(F.log("n_shingles") / F.lit(-np.log(percent / 100)))
    known = links.select(F.explode(F.array("x", "y")).alias("set_id")).distinct().withColumn("found", F.lit(True))
    rows = clusters.join(known, "set_id", "left").select(
        "cluster", "set_id", "n_shingles", level.alias("level"), F.coalesce("found", F.lit(False)).alias("settled")
    )
    plan = rows.groupBy("cluster", "level", "settled").agg(F.ceil(_blocks_full()).cast("int").alias("chunks"))
    chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    blocks = plan.select("cluster", "level", "settled", chunk).withColumn("block", F.struct("level", "settled", "chunk"))
    a, b = blocks.alias("a"), blocks.alias("b")
    near = F.expr("a.cluster = b.cluster AND b.level BETWEEN a.level AND a.level + 1 AND b.block >= a.block AND NOT (a.settled AND b.settled)")
    pairs = a.join(b, near).select(F.col("a.cluster").alias("cluster"), F.col("a.block").alias("one"), F.col("b.block").alias("two"))

    def placed_on(block: str, side: int) -> Column:
        return F.struct(F.col(block).alias("block"), F.lit(side).alias("side"))

    both = F.when(F.col("one") == F.col("two"), F.array(placed_on("one", 2))).otherwise(F.array(placed_on("one", 0), placed_on("two", 1)))
    sides = pairs.select("cluster", F.xxhash64("cluster", "one", "two").alias("pair"), F.explode(both).alias("s"))
    sides = sides.select("cluster", "pair", "s.block.*", "s.side")
    own = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    placed = rows.join(plan, ["cluster", "level", "settled"]).withColumn("chunk", own)
    return placed.join(sides, ["cluster", "level", "settled", "chunk"]).select("set_id", "pair", "side")


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``row``, a hash of both that is never null."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))


def _least(*columns: str) -> Column:
    """The row with the least id, null ids last."""
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), *columns))


def _grouped(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, ``row``, ``n_shingles`` and ``root`` of the identified ``rows``: equal for linked sets, null for empty ones."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    sets = with_sets(rows, "text", size, percent).drop("text").checkpoint()
    edges = candidates(shared_lists(rows.select("text"), size, percent).checkpoint(), sets, percent).checkpoint()
    clusters = connected_components(spark, edges).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    first = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(_least("id", "row", "n_shingles").alias("r"))
    chosen = _first_places(clusters.join(first, "set_id").select("set_id", "cluster", "r.row", "r.n_shingles")).checkpoint()

    def elements(texts: pa.Array) -> dict[str, pa.Array]:
        found, offsets = shingle_sets(texts, size)
        data = found.tobytes()
        return {"elements": pa.array([data[8 * a : 8 * b] for a, b in zip(offsets, offsets[1:])], pa.binary())}

    texts = maybe_among(rows.select("row", "text"), chosen, "row").join(chosen.select("row", "set_id", "places", "large"), "row").dropDuplicates(["row"])
    members = add_columns(texts, "text", "elements binary", lambda: elements).drop("text", "row").checkpoint()
    links = _linked_pairs(members.select("set_id", "elements", F.inline("places")), percent).checkpoint()
    open_places = _later_places(chosen.where("large"), links, percent)
    later = _linked_pairs(members.where("large").select("set_id", "elements").join(open_places, "set_id"), percent)
    roots = connected_components(spark, links.unionByName(later)).select(F.col("node").alias("set_id"), "root")
    return sets.join(roots, "set_id", "left").select("id", "row", "n_shingles", F.coalesce("root", "set_id").alias("root"))


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, percent: int = 85
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    The last is the least id reachable over links, its own included. A document's
    set are its distinct runs of ``size`` words in lower case (all words, if
    fewer). Documents link if ``100 * intersection >= percent * union``. Null and
    empty texts have an empty set and link to nothing. Rows with equal ids and
    different texts are different documents; a null id is never the least.
    """
    rows = _grouped(_identified(docs, id_col, text_col), size, percent).checkpoint()
    least = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def without_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The row with the least id of every group that :func:`link_documents` finds, with all its columns.

    Rows with null ids come last in a group. Documents without words are groups
    of their own. Of repeated rows, one stays.
    """
    key = F.coalesce("root", "row").alias("key")
    grouped = _grouped(_identified(docs, id_col, text_col), size, percent).select("id", "row", key).checkpoint()
    groups = grouped.groupBy("key").agg(_least("id", "row").alias("r"), F.count(F.lit(1)).alias("n")).checkpoint()
    several = grouped.join(groups.where("n > 1"), "key").select("row").checkpoint()
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.xxhash64(id_col, text_col).alias("row"))
    alone = maybe_among(whole, several, "row", others=True)
    first = maybe_among(whole, several, "row").join(groups.select("r.row"), "row", "left_semi").dropDuplicates(["row"])
    return alone.unionByName(first).select("doc.*")
