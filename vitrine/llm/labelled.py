"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label, weight) of at most ``per_class`` documents of each label 0 and 1.

    The sample is the same on every run: the ids with the smallest hashes.  ``weight``
    is how many labelled documents a sampled one stands for.  Labels other than 0 and 1
    and repeated ids are left out.  Only the chosen ids, bounded by ``per_class``, are
    sent to the executors.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").dropDuplicates(["id"]))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
             .withColumn("weight", F.lit(max(1.0, totals.get(value, 0) / per_class))) for value in (0, 1)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(parts[0].union(parts[1])), "id").select("id", "text", "label", "weight")
