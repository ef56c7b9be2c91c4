"""Rule-based document quality, with the lines that many documents of a host share.

Menus, notices and footers repeat across the pages of a host but not within a
page, so rules on a single document miss them. Here normalised lines are hashed
and counted by the distinct documents of their host that have them; lines above
the limit are removed, and documents that lose too much are rejected. Lines are
counted by their hashes; texts are shuffled once, to meet the lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def words(text: Column) -> Column:
    """The words of a text: what stands between ASCII blanks."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda w: w != "")


def repeated_words(found: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that the array ``found`` has more than once.

    Runs are hashed and sorted, so that equal ones are neighbours; the places of
    those are sorted again and the words that they cover counted once.
    """
    starts = F.when(F.size(found) >= window, F.sequence(F.lit(0), F.size(found) - window)).otherwise(F.array().cast("array<int>"))
    runs = F.sort_array(
        F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(found, i + k) for k in range(window)]).alias("h"), i.alias("i")))
    )

    def again(sorted_runs: Column) -> Column:
        return F.filter(
            sorted_runs,
            lambda r, k: (F.get(sorted_runs, k - 1)["h"] == r["h"]) | F.coalesce(F.get(sorted_runs, k + 1)["h"] == r["h"], F.lit(False)),
        )

    def covered(places: Column) -> Column:
        step = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            step,
            lambda done, i: F.struct(
                (done["n"] + i + window - F.greatest(done["end"], i)).alias("n"), (i + window).alias("end")
            ),
            lambda done: done["n"],
        )

    places = F.sort_array(F.transform(_with(runs, again), lambda r: r["i"]))
    return covered(places).cast("bigint")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; null texts count as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in three-word runs
    found more than once) and ``base_failed``: under 50 words, or more than half
    of them in such runs. Columns of those names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )
    counted = docs.withColumn("_words", words(F.col(text_col))).withColumn("_counts", measured)
    return counted.withColumns(
        {
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint"),
            **{name: F.col(f"_counts.{name}") for name in ("n_words", "word_chars", "n_repeat_words")},
            "base_failed": F.expr("_counts.n_words < 50 OR 100 * _counts.n_repeat_words > 50 * _counts.n_words"),
        }
    ).drop("_words", "_counts")


def _normalised(line: Column) -> Column:
    """Lines that differ in letter case, digits or spacing only are the same line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), _BLANKS, " "))


def shared_lines(
    docs: DataFrame, host_col: str, text_col: str, most_documents: int, most_share: float
) -> DataFrame:
    """For each ``host`` and ``content`` (hash of a text) that has lines above the limits: their hashes."""
    lines = (
        docs.select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
        .select("host", "content", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _normalised))).alias("line"))
        .where("line != ''")
        .select("host", "content", F.xxhash64("line").alias("line"))
    )
    seen = lines.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"))
    hosts = docs.groupBy(F.col(host_col).alias("host")).agg(F.countDistinct(F.xxhash64(text_col)).alias("host_documents"))
    common = (
        seen.where(F.col("documents") > most_documents)
        .join(hosts, seen["host"].eqNullSafe(hosts["host"]))
        .where(F.col("documents") > most_share * F.col("host_documents"))
        .select(seen["host"].alias("common_host"), F.col("line").alias("common_line"))
    )
    matched = lines.join(common, lines["host"].eqNullSafe(common["common_host"]) & (F.col("line") == F.col("common_line")))
    distinct = matched.select("host", "content", "line").distinct()
    return distinct.groupBy("host", "content").agg(F.collect_list("line").alias("lines"))


def apply_rules(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    most_documents: int = 20,
    most_share: float = 0.05,
    least_left: float = 0.5,
) -> DataFrame:
    """``docs`` with word counts, ``clean_text`` without the lines that its host shares widely, and ``kept``.

    A line is removed if more than ``most_documents`` distinct texts of a host
    and more than ``most_share`` of them have it; exact copies count as one, as
    removing copies is another step's work. ``kept`` is false for documents that
    fail the rules of ``with_word_counts`` or keep less than ``least_left`` of
    their words. Null hosts are one host, null texts are empty, repeated rows
    stay; columns of the names added are replaced.
    """
    shared = shared_lines(docs, host_col, text_col, most_documents, most_share).select(
        F.col("host").alias("_host"), F.col("content").alias("_content"), F.col("lines").alias("_lines")
    )
    counted = with_word_counts(docs, text_col).withColumn("_text_hash", F.xxhash64(text_col))
    joined = counted.join(
        shared, counted[host_col].eqNullSafe(shared["_host"]) & (F.col("_text_hash") == F.col("_content")), "left"
    )
    left = F.filter(
        F.split(text_col, "\n"), lambda line: ~F.array_contains("_lines", F.xxhash64(_normalised(line)))
    )
    clean = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    # Counted in the text that is left: a document may have a shared line many times.
    n_left = F.when(F.col("_lines").isNull(), F.col("n_words")).otherwise(F.size(words(F.col("clean_text"))))
    kept = ~F.col("base_failed") & (n_left >= least_left * F.col("n_words"))
    return joined.withColumn("clean_text", clean).withColumn("kept", kept).drop("_host", "_content", "_lines", "_text_hash")
