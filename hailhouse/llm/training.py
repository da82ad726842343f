"""Build a bounded sample of labelled documents for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, min_by, xxhash64

from hailhouse.llm.documents import to_keyed_rows
from hailhouse.sources.scratch import materialize


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` distinct texts with a ``label`` and a hashed sort key, ``draw``.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Rows with a null id
    or a label other than 0 or 1 are skipped, and conflicting labels resolve to the minimum.
    Documents are sampled by a hash of their id, so the result does not depend on row order.
    """
    label = col(label_col).cast("double")
    valid_labels = labels.where(label.isin(0, 1)).select("doc_id", label.alias("label"))
    texts = to_keyed_rows(docs).select("doc_id", "edition", "text")
    sampled_labels = (
        texts.groupBy("doc_id")
        .count()
        .join(
            valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"
        )
        .select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(make_valid_utf8(min_by("text", "edition")).alias("text"))
        .groupBy("text")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
