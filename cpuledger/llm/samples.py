"""Bounded samples of labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int, usable: Column | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """At most ``size`` documents with their ``label`` (0 or 1), chosen evenly by a hash of the id.

    ``usable`` says which rows of ``labels`` may be learnt from. Ids or labels
    that are null, and ids with different labels, are left out. Only the sample's
    ids and labels are sent to the tasks that read the documents.
    """
    rows = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    if usable is not None:
        rows = rows.where(usable)
    agreed = rows.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("_high"))
    chosen = agreed.where("label = _high").orderBy(F.xxhash64("_id"), "_id").limit(size)
    return docs.drop("label").join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).drop("_id", "_high")
