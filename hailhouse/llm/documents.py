"""Assign keys to documents and join annotations back to their rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from hailhouse.operators.joins import fits_broadcast
from hailhouse.sources.scratch import materialize

DOC_KEY = ("doc_id", "edition")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's ``DOC_KEY``, null-filled text and a ``row`` struct of all columns.

    ``edition`` is a hash of the text and ``extra_columns`` that distinguishes documents with the
    same ID. Nesting the input columns in ``row`` avoids name collisions with operator columns.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text, *extra_columns).alias("edition"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def from_keyed_rows(keyed_rows: DataFrame, **added: Column) -> DataFrame:
    """Unnest the ``row`` struct from ``to_keyed_rows``, adding or replacing the ``added`` columns."""
    row = reduce(lambda acc, field: acc.withField(*field), added.items(), col("row"))
    return keyed_rows.select(row.alias("row")).select("row.*")


def join_annotations(
    keyed_rows: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Null-safe join keyed rows to annotations, which must be unique per ``DOC_KEY``."""
    aliases = {name: f"noted_{name}" for name in DOC_KEY}
    condition = reduce(
        and_, (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    )
    return keyed_rows.join(
        annotations_df.withColumnsRenamed(aliases), condition, how
    ).drop(*aliases.values())


def materialize_annotations(annotations_df: DataFrame) -> DataFrame:
    """Materialize sparse document annotations and add a broadcast hint if they are small enough.

    Broadcasting avoids shuffling the document text. Otherwise the join shuffles both sides.
    """
    materialized = materialize(annotations_df)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized
