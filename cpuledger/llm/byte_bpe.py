"""Byte-level BPE: texts to token ids and back.

Byte-pair encoding merges, again and again, the leftmost neighbours whose joined
bytes have the lowest rank in the vocabulary. Here a segment tree over the byte
positions of a piece holds the rank of the pair that starts at each live
position; its root is the leftmost minimum. A merge changes the pairs of the
merged token and of its left neighbour only, so it costs a few updates of
logarithmic length, and a piece of n bytes takes O(n log n) however long it is.

Pieces of similar length are merged side by side as numpy rows, one merge of
each a step; very long pieces get a tree of their own. Every distinct piece of
a batch is merged once.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from cpuledger.llm.batches import PieceMemory, add_columns, joined_lists, list_array, list_parts

#: How the rank files' own tokenizer cuts a text into pieces that never merge with each other.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two blanks in a row; texts that have them are cut by SPLIT alone.
_RUN_OF_BLANKS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}][ ]|[ ][\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_NONE = np.iinfo(np.int64).max
_SHIFT = 20
_ROW_LIMIT = 1024  # bytes; longer pieces get a tree of their own
_CELLS = 1 << 17
_BLOCK = 1 << 11


def stand_ins() -> dict[int, str]:
    """Characters that are a letter or a number to one of the libraries only, and others that are what tiktoken takes them for.

    The libraries follow different versions of Unicode, so their patterns would
    cut texts with rare letters differently. Characters are compared a block at a
    time, as every worker does this when it starts.
    """
    found = {}
    for pattern, instead in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        for start in range(0, 0x110000, _BLOCK):
            if 0xD800 <= start < 0xE000:  # halves of characters
                continue
            block = "".join(map(chr, range(start, start + _BLOCK)))
            theirs = set(finder.decode(finder.encode_ordinary(block)))
            ours = set("".join(regex.findall(pattern, block)))
            found |= {ord(c): instead for c in theirs - ours} | {ord(c): found.get(ord(c), "!") for c in ours - theirs}
    return found


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The rank, which is also the id, of each token in a rank file."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}


class Vocabulary:
    """Ranks of byte strings, and the merges that lead to them."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT):
        self.ranks = read_ranks(rank_file)
        self.pattern = regex.compile(pattern)
        self._stand_ins = stand_ins()
        self._unlike = frozenset(map(chr, self._stand_ins))
        self._memory = PieceMemory(self._encode_parts, limit=400_000)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``_NONE`` where the vocabulary has none."""
        keys = (left << _SHIFT) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, and the offsets of each piece's in them."""
        counts = np.zeros(len(pieces), np.int64)
        found: list[np.ndarray] = [np.empty(0, np.int64)]
        order: list[int] = []
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                by_width.setdefault(0, []).append(i)
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            order += members
            if width == 0:
                found.append(np.array([self.ranks[pieces[i]] for i in members]))
                counts[members] = 1
            elif width > _ROW_LIMIT:
                for i in members:
                    found.append(np.array(self._merge_one(pieces[i])))
                    counts[i] = len(found[-1])
            else:
                step = max(1, _CELLS // width)
                for start in range(0, len(members), step):
                    chosen = members[start : start + step]
                    ids, counts[chosen] = self._merge_rows([pieces[i] for i in chosen], width)
                    found.append(ids)
        starts = np.zeros(len(pieces), np.int64)
        own = np.array(order, np.int64)
        starts[own] = np.cumsum(counts[own]) - counts[own]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        return np.concatenate(found)[places], offsets

    def _merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes side by side: their ids, and how many each has."""
        rows, wide = len(pieces), width + 1  # one more position stands for "no neighbour"
        sizes = np.fromiter(map(len, pieces), np.int64, rows)
        token = np.full((rows, wide), -1, dtype=np.int64)
        token[np.arange(wide) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, wide + 1), width), (rows, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (rows, 1))
        tree = np.full((rows, 2 * width), _NONE, dtype=np.int64)
        rank = self.pair_rank(token[:, :width], token[:, 1:])
        tree[:, width:] = np.where(rank == _NONE, _NONE, rank * width + np.arange(width))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        flat_token, flat_after, flat_before, flat = token.ravel(), after.ravel(), before.ravel(), tree.ravel()
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live):
            base, root = live * wide, live * (2 * width)
            merged, at = np.divmod(flat[root + 1], width)
            gone = flat_after[base + at]
            right, left = flat_after[base + gone], flat_before[base + at]
            flat_token[base + at] = merged
            flat_token[base + gone] = -1
            flat_after[base + at] = right
            flat_before[base + right] = at
            left_rank = self.pair_rank(flat_token[base + left], merged)
            left_rank[left == width] = _NONE
            right_rank = self.pair_rank(merged, flat_token[base + right])
            flat[root + width + gone] = _NONE
            flat[root + width + at] = np.where(right_rank == _NONE, _NONE, right_rank * width + at)
            has_left = left != width
            flat[(root + width + left)[has_left]] = np.where(left_rank == _NONE, _NONE, left_rank * width + left)[has_left]
            nodes = [width + at, width + gone, width + np.where(has_left, left, at)]
            for _ in range(width.bit_length() - 1):
                for k, node in enumerate(nodes):
                    nodes[k] = node = node >> 1
                    child = root + 2 * node
                    flat[root + node] = np.minimum(flat[child], flat[child + 1])
            live = live[flat[root + 1] != _NONE]
        kept = token[:, :width] >= 0
        return token[:, :width][kept], kept.sum(axis=1)

    def _merge_one(self, piece: bytes) -> list[int]:
        """The same for one long piece, on plain lists."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        token = [int(i) for i in self.byte_ids[np.frombuffer(piece, np.uint8)]]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        none, pairs = int(_NONE), self.pairs

        def key(i: int) -> int:
            j = after[i]
            rank = pairs.get(token[i] << _SHIFT | token[j]) if j < size else None
            return none if rank is None else rank * width + i

        tree = [none] * (2 * width)
        tree[width : width + size] = [key(i) for i in range(size)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] != none:
            merged, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone], after[at] = merged, -1, after[gone]
            if after[gone] < size:
                before[after[gone]] = at
            update(gone, none)
            update(at, key(at))
            if before[at] >= 0:
                update(before[at], key(before[at]))
        return [t for t in token if t >= 0]

    def _pieces(self, part: str) -> list[str]:
        if not part.isascii() and not self._unlike.isdisjoint(part):
            return [part[m.start() : m.end()] for m in self.pattern.finditer(part.translate(self._stand_ins))]
        return self.pattern.findall(part)

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of parts of texts that begin and end between two pieces."""
        seen: dict[str, int] = {}
        pieces, ends = [], [0]
        for part in parts.to_pylist():
            pieces += [seen.setdefault(p, len(seen)) for p in self._pieces(part)]
            ends.append(len(pieces))
        ids, offsets = self.encode_pieces([p.encode() for p in seen])
        return joined_lists(np.array(pieces, np.int64), np.array(ends), ids, offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        single = pc.invert(pc.or_(pc.match_substring_regex(texts, _RUN_OF_BLANKS), pc.match_substring(texts, "\0")))
        rows = np.arange(len(texts))
        mask = single.to_numpy(zero_copy_only=False)
        # Between a character and a single blank there is always a cut, so these
        # texts can be cut there first, and each distinct part looked at once.
        marked = pc.split_pattern(pc.replace_substring(texts.filter(single), " ", "\0 "), "\0")
        whole = texts.filter(pc.invert(single))
        parts = pa.concat_arrays([marked.flatten(), whole])
        sizes = np.concatenate([pc.list_value_length(marked).to_numpy(zero_copy_only=False), np.ones(len(whole), np.int64)])
        found, offsets = self._memory.rows(parts, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        order = np.argsort(np.concatenate([rows[mask], rows[~mask]]))
        return list_array(found, offsets).take(pa.array(order))


class TokenBytes:
    """The bytes of each token: all that decoding needs of a vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        values, offsets = list_parts(ids)
        tokens = self.tokens.take(pa.array(values))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), b"")


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


@lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> TokenBytes:
    return TokenBytes(rank_file)


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col`` (array<int>).

    ``rank_file`` is a local file of the submitting machine with a base64 token
    and its rank a line; its bytes travel with the job. Special tokens are
    ordinary text. Null and empty texts get an empty array; a column already
    named ``ids_col`` is replaced; repeated rows stay.
    """
    content = Path(rank_file).read_bytes()

    def make():
        vocabulary = _vocabulary(content, pattern)
        return lambda texts: {ids_col: vocabulary.encode(texts)}

    return add_columns(docs, text_col, f"`{ids_col}` array<int>", make)


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes of each row's token ids in ``bytes_col`` (binary).

    Null and empty arrays give empty bytes. Bytes, not text: a part of an
    encoding can end inside a character.
    """
    content = Path(rank_file).read_bytes()

    def make():
        tokens = _token_bytes(content)
        return lambda ids: {bytes_col: tokens.decode(ids)}

    return add_columns(df, ids_col, f"`{bytes_col}` binary", make)
