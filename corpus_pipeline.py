"""From raw documents to token ids: clean, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the documents that its predecessor kept and the
folder with the companion tables, and returns documents with the same columns;
the last one returns token ids. ``run`` writes what a stage returns as Parquet
in the shared checkpoint folder and reads it again for the next, so a lost
executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpuledger.llm import byte_bpe, decontamination, ngram_join, secret_scan, toxicity
from cpuledger.llm.runs import SAMPLE_SIZE, table, vocabulary_file
from cpuledger.llm.samples import labelled_sample
from cpuledger.session import work_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new folder in the shared checkpoint folder and read from there."""
    folder = work_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't taken to be toxic, by a model learnt from the labelled ones."""
    model = toxicity.fit_on_sample(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", SAMPLE_SIZE))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest id of each group that shares 80 % of its five-word runs."""
    return ngram_join.without_near_copies(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of secrets that aren't widely copied examples."""
    found = secret_scan.find_secrets(docs)
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level token ids of each document, and whether they decode to its text.

    The ids are saved before they are decoded. In one job, each task would keep
    two Python workers at once, and an executor twice the memory for them.
    """
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    ids = saved(spark, byte_bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"), ranks), "token_ids")
    coded = byte_bpe.decode_ids(ids, ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), name)
    return docs
