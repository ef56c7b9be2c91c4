"""Conversations for chat training from trees of replies.

A message can have several replies, so a thread is a tree, and each way from its
root to a leaf is a possible conversation. Self-joins join every message to its
ancestors, doubling the distance each time; branches are ranked by the mean
score of their messages, and each chosen one is written in a chat template.

Inside texts the start of a control string, ``<|``, gets a backslash between its
characters (one more, if there are some already), so that no text can pose as a
turn and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.session import checkpoint_root

_START, _END, _LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every way from a root to a leaf: ``tree``, ``leaf``, its ``path`` of ids and mean ``score``.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``. A message whose
    parent is null or missing is a root; null scores count as 0. Messages that
    are their own ancestors belong to no path.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    replied = nodes.where("parent IS NOT NULL").select(F.col("tree").alias("_tree"), F.col("parent").alias("_id")).distinct()
    is_leaf = nodes.join(
        replied, nodes["tree"].eqNullSafe(replied["_tree"]) & (nodes["id"] == replied["_id"]), "left"
    ).select("tree", "id", "parent", "score", F.col("_id").isNull().alias("leaf"))
    ways = is_leaf.select(
        "tree", "id", "leaf", F.col("parent").alias("up"), F.array("id").alias("path"), F.col("score").alias("total")
    ).checkpoint()
    while not ways.where("up IS NOT NULL").isEmpty():
        above = ways.select(
            F.col("tree").alias("_tree"), F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("path").alias("_path"),
            F.col("total").alias("_total"),
        )
        joined = ways.join(above, ways["tree"].eqNullSafe(above["_tree"]) & (ways["up"] == above["_id"]), "left")
        ways = (
            joined.select(
                "tree", "id", "leaf", F.col("_up").alias("up"),
                F.concat(F.coalesce("_path", F.array().cast(above.schema["_path"].dataType)), "path").alias("path"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            )
            .where(F.size(F.array_distinct("path")) == F.size("path"))
            .checkpoint()
        )
    return ways.where("leaf").select("tree", F.col("id").alias("leaf"), "path", (F.col("total") / F.size("path")).alias("score"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` conversations of each tree: ``tree``, ``branch`` (1 is best), ``formatted``, ``loss_spans``.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent``,
    ``score``, ``role`` and ``text``; other columns are ignored, null roles and
    texts are empty. Ties go to the leaf with the lowest id. ``loss_spans`` are the ranges, in
    characters of ``formatted``, of the assistant's texts, which training learns from.
    """
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = reply_paths(messages).withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    places = chosen.select(F.col("tree").alias("_tree"), "branch", F.posexplode("path").alias("place", "_id"))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", _LINE)
    turns = messages.select("tree", "id", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    joined = turns.join(places, turns["tree"].eqNullSafe(places["_tree"]) & (turns["id"] == places["_id"]))
    by_branch = joined.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(_START), t["role"], F.lit("\n"), t["text"], F.lit(_END)))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + len(_START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(_END)).alias("at"), spans.alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return by_branch.select("tree", "branch", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        role = F.substring(part, F.lit(len(_START) + 1), head - len(_START) - 1)
        return F.struct(
            unescape(F.regexp_replace(role, r"<\|line\|>", "\n")).alias("role"),
            unescape(F.substring(part, head + 1, F.length(part))).alias("text"),
        )

    return F.transform(parts, turn)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as messages that each reply to the one before.

    Rows of the same turn follow each other in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text")
    return rows.withColumns({"parent": F.when(F.col("id") > 1, F.col("id") - 1), "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what the formatted text holds, as counts and digests."""
    made = format_conversations(threads(conversations))
    turns = read_turns(F.col("formatted"))
    learnt = learnt_text(F.col("formatted"), F.col("loss_spans"))
    read = made.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), learnt.alias("learnt"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
