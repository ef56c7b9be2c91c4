"""Token ids as Parquet files that can be read selectively.

A corpus is written once and read many times: whole files in order for training,
single columns or single documents for checks and sampling. The files hold a
row per document in ascending id order, with the token ids as a list column and
small columns for their number and place. Ids are dictionary or delta encoded,
row groups and pages have fixed sizes, and each page's range of document ids is
in the page index, so that reading one document opens one page of a file.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cpuledger.llm.batches import PieceMemory, add_columns, joined_lists, list_array, list_parts

#: Bytes of text that are encoded together: the more, the fewer times a word is looked up.
PART_BYTES = 4 << 20
#: Version 2 pages allow delta encoding where a dictionary doesn't pay.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


#: Words of Latin letters, perhaps with points and commas after them: one piece for the tokenizer's model, and points.
_PLAIN_WORD = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}]+[.,]*$"


class WordEncoder:
    """A tokenizer that drops white space, applied to each distinct word once.

    Such a tokenizer never joins anything across white space, so a text's ids
    are those of its words in order. Plain words go straight to the tokenizer's
    model: the steps before it would only put them in lower case.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        self._shown = {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}
        self._memory = PieceMemory(self._encode_words)

    def _library(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _core(self, word: str) -> list[int]:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._shown)
        return [t.id for t in self._model.tokenize(shown)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, and their offsets: each is a core and its tail, or a whole word and nothing."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        mask = plain.to_numpy(zero_copy_only=False)
        chosen = words.filter(plain)
        cores = pc.utf8_lower(pc.utf8_rtrim(chosen, ".,")).dictionary_encode()
        tails = pc.replace_substring_regex(chosen, "^[^.,]+", "").dictionary_encode()
        lists = [*map(self._core, cores.dictionary.to_pylist()), *self._library(tails.dictionary.to_pylist())]
        split, known = len(cores.dictionary), len(lists)
        lists += [*self._library(words.filter(pc.invert(plain)).to_pylist()), []]
        codes = np.full((len(words), 2), len(lists) - 1)
        codes[mask, 0] = cores.indices.to_numpy(zero_copy_only=False)
        codes[mask, 1] = split + tails.indices.to_numpy(zero_copy_only=False)
        codes[~mask, 0] = known + np.arange(len(words) - mask.sum())
        offsets = np.cumsum([0, *map(len, lists)])
        ids = np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1])
        return joined_lists(codes.ravel(), 2 * np.arange(len(words) + 1), ids, offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text with ``end_id`` after it, and their offsets."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        ids, offsets = self._memory.rows(words.flatten(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of every whole text to Parquet files in ``folder``, in ascending id order.

    ``tokenizer_file`` is a local file of the submitting machine in the format of
    the tokenizers library, of a tokenizer that drops white space. Columns:
    ``doc_id``, ``n_tokens``, ``position`` (ids before the document in its part)
    and ``token_ids``, each document's ending with ``end_id``. Null and empty
    texts have only that id; null ids come first; repeated rows stay, equal ids
    in order of their texts.
    """
    definition = Path(tokenizer_file).read_text()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def make():
        encoder, written = _encoder(definition), 0

        def columns(texts: pa.Array) -> dict[str, pa.Array]:
            nonlocal written
            ids, offsets = encoder.encode(texts, end_id)
            made = {
                "n_tokens": pa.array(np.diff(offsets)),
                "position": pa.array(offsets[:-1] + written),
                "token_ids": list_array(ids, offsets),
            }
            written += int(offsets[-1])
            return made

        return columns

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = add_columns(ordered, "text", "n_tokens bigint, position bigint, token_ids array<int>", make, PART_BYTES)
    encoded.drop("text").write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    Selecting only the small columns leaves the ids unread. A part is what one
    task wrote, in one file or, under a limit of rows a file, in several. Where
    each part starts is summed from one row a part.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("bigint")
    rows = spark.read.parquet(folder).select("*", part.alias("part"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("position")).alias("start"), "n_tokens", "token_ids"
    )


def with_checksum(tokens: DataFrame, ids_col: str = "token_ids", name: str = "ids_crc32") -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""

    def checksums(ids: pa.ListArray) -> dict[str, pa.Array]:
        values, offsets = list_parts(ids)
        data, cuts = memoryview(values.astype("<u4").tobytes()), (offsets * 4).tolist()
        return {name: pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())}

    return add_columns(tokens, ids_col, f"`{name}` bigint", lambda: checksums)
