"""Bounded samples of labelled documents, for models that one task trains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    keep: Column | None = None) -> DataFrame:
    """At most ``most`` documents of each class: ``doc_id, text, label, weight``.

    ``label`` is a column of ``labels`` that holds 0 or 1; other values and documents
    for which ``keep`` is false take no part.  The documents with the smallest hash of
    their doc_id are chosen, from ids alone, so only the texts of the sample travel.
    ``weight`` is the number of labelled documents that each one stands for.  Of rows
    that share a doc_id the greatest label and the least text count.
    """
    known = labels.where(F.col(label).isin(0, 1))
    if keep is not None:
        known = known.where(keep)
    known = (known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = []
    for value, size in sorted(sizes.items()):
        rows = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen += [(r["doc_id"], value, size / min(size, most)) for r in rows.collect()]
    table = docs.sparkSession.createDataFrame(chosen, "doc_id long, label int, weight double")
    return (docs.select("doc_id", "text").join(F.broadcast(table), "doc_id")
            .groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text")).select("doc_id", "text", "label", "weight"))
