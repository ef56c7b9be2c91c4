"""Ready-made corpus jobs: each reads ``documents`` and its companions from a folder of Parquet tables.

Every function takes the session and that folder and returns its result. The
vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpuledger.llm import (
    byte_bpe,
    decontamination,
    language_model,
    line_rules,
    ngram_join,
    quality,
    repeats,
    secret_scan,
    token_files,
    toxicity,
)
from cpuledger.llm.samples import labelled_sample
from cpuledger.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Most labelled documents that a classifier is fitted on.
SAMPLE_SIZE = 6_000


def _fold(parts: int) -> Column:
    """Part of the labelled documents that an id belongs to, by its checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(scores: DataFrame, score: str, held_out: Column, least: float = 0.3) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= least).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    sample = labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", SAMPLE_SIZE, ~held_out)
    return _scored(toxicity.score_toxicity(docs, toxicity.fit_on_sample(sample)), "toxicity", held_out, toxicity.TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    sample = labelled_sample(docs, table(spark, data_dir, "labels"), "quality", SAMPLE_SIZE, ~held_out)
    return _scored(quality.score_quality(docs, quality.fit_on_sample(sample)), "quality", held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that contaminates it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the text decoded from them, as digests."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's word-level token ids to files and return what the files hold."""
    folder = work_dir(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_files.write_tokens(docs, folder, vocabulary_file("word_bpe_49k.json"), end_id=2)
    tokens = token_files.with_checksum(token_files.read_tokens(spark, folder))
    return tokens.select("doc_id", "start", "n_tokens", "ids_crc32")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return line_rules.apply_rules(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has secrets, and how many of each kind."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    base = secret_scan.strict(F.col("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word runs."""
    return ngram_join.link_documents(table(spark, data_dir, "documents"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of twenty words or more that stand earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a word-pair model of nine tenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, _fold(10) != 0)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
