"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on all of the input's."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII blanks, and the offsets of each text's; null texts have none."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    hashes = table[codes] if len(distinct) else np.empty(0, np.uint64)
    # A blank at either end of a text leaves an empty word there.
    filled = np.array([w != b"" for w in distinct], bool)[codes] if len(distinct) else np.empty(0, bool)
    if filled.all():
        return hashes, offsets
    return hashes[filled], np.concatenate([[0], np.cumsum(filled)])[offsets]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each place, for places with that many after them."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = mixed(found * _ODD + words[k : k + count] + np.uint64(k + 1))
    return found


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words in lower case, and the offsets of the texts.

    A text of fewer words has one for all of them, a text without words none.
    """
    words, offsets = word_hashes(texts, lower=True)
    lengths = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    place = np.arange(len(words))
    left = np.repeat(offsets[1:], lengths) - place
    whole = (left >= size) | (place == np.repeat(offsets[:-1], lengths))
    found = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = left > k
        found = np.where(inside, mixed(found * _ODD + padded[k : k + len(words)] + np.uint64(k + 1)), found)
    owner, found = np.repeat(np.arange(len(texts)), lengths)[whole], found[whole]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
