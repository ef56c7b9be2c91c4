"""Secrets in documents, told from examples by who has them.

Patterns find candidates. Whether one matters shows in the whole corpus: a key
copied from a manual stands in the documents of many owners, a live one with a
single owner. So the hashes of all candidates are counted by distinct documents
and owners. Candidates of the strict patterns are always reported; long mixed
strings, which are often harmless, only if one owner alone has them.

Patterns are matched whole-text in Spark's own functions. These return matches
without their places, but the texts between matches come from splitting by the
same pattern, and the lengths of both give every place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.session import checkpoint_root

#: Kind, pattern, its group that holds the secret, and the least length of that.
STRICT = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long strings of capitals, small letters and digits.
MIXED = ("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24)
_ORDER = {kind: i for i, (kind, *_) in enumerate((*STRICT, MIXED))}


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches in order, without those whose secret is too short."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.arrays_zip(whole.alias("match"), F.split(text, pattern, -1).alias("before"), secret.alias("secret"))
    empty = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,hash:bigint>>")
    placed = F.aggregate(
        F.filter(found, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["before"]) + F.length(m["match"])).alias("at"),
            F.when(
                F.length(m["secret"]) >= least,
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(m["before"])).alias("start"),
                            (done["at"] + F.length(m["before"]) + F.length(m["match"])).alias("end"),
                            F.lit(_ORDER[kind]).alias("rank"),
                            F.lit(kind).alias("kind"),
                            F.xxhash64(m["secret"]).alias("hash"),
                        )
                    ),
                ),
            ).otherwise(done["spans"]),
        ),
        lambda done: done["spans"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    owner_col: str = "source",
    text_col: str = "text",
    example_owners: int = 5,
) -> DataFrame:
    """``docs`` with ``secrets``: spans of each whole text in order of their start.

    A span has ``start`` and ``end`` (exclusive) in characters, ``kind``, the
    number of ``documents`` and ``owners`` that have the same secret, and
    ``live``, false for widely copied examples, those of ``example_owners`` or
    more owners. Null and empty texts have none; a null owner counts as no
    owner; repeated rows stay; a column named ``secrets`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col), F.col(owner_col), F.col(text_col))
    spans = F.concat(*[_matches(text, *rule) for rule in (*STRICT, MIXED)])
    found = (
        docs.select(key.alias("_key"), F.col(id_col).alias("document"), F.col(owner_col).alias("owner"), spans.alias("spans"))
        .where(F.size("spans") > 0)
        .checkpoint()
    )
    each = found.select("_key", "document", "owner", F.inline("spans")).distinct()
    spread = each.groupBy("hash").agg(F.countDistinct("document").alias("documents"), F.countDistinct("owner").alias("owners"))
    judged = each.join(spread, "hash").where((F.col("kind") != MIXED[0]) | (F.col("owners") <= 1))
    span = F.struct(
        "start", "rank", "end", "kind", "documents", "owners", (F.col("owners") < example_owners).alias("live")
    )
    by_document = judged.groupBy("_key").agg(F.sort_array(F.collect_list(span)).alias("_found"))
    joined = docs.drop("secrets").withColumn("_own", key).join(by_document, F.col("_own") == F.col("_key"), "left")
    none = F.array().cast(by_document.schema["_found"].dataType)
    return joined.withColumn("secrets", F.coalesce("_found", none)).drop("_own", "_key", "_found")


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def strict(secrets: Column) -> Column:
    """The spans that the strict patterns found."""
    return F.filter(secrets, lambda s: s["kind"] != MIXED[0])


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of live secrets; spans that overlap share one."""
    done = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        F.filter(secrets, lambda s: s["live"]),
        done,
        lambda d, s: F.when(
            s["start"] >= d["at"],
            F.struct(
                F.concat(d["text"], F.substring(text, d["at"] + 1, s["start"] - d["at"]), F.lit(mark)).alias("text"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(d["text"].alias("text"), F.greatest(d["at"], s["end"]).alias("at"))),
        lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))),
    )
