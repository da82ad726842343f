"""Mixing sources to target weights by systematic sampling.

A document's expected number of copies is its source's ``target / source_size``. Within each
source, a random offset is added to the running total of expected copies, and a document is
emitted once for every integer the total crosses at that document. Documents are sorted by size,
so a source's sampled word count differs from its target by at most its longest document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hailhouse.frames import create_local_df
from hailhouse.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_annotations,
    to_keyed_rows,
    from_keyed_rows,
)
from hailhouse.llm.skew import salted_join, running_total
from hailhouse.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so they do not depend on how the documents are partitioned.
_COPIES_TYPE = "decimal(22, 14)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and ``target``, and the ``copies`` to sample.

    ``weights`` maps ``source`` values to weights; unlisted sources get zero. A sequence is assigned
    round-robin to the sources in code point order; null counts as a source and sorts last. A
    budget of ``share`` times the total word count is split by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources.

    Documents with no words are never sampled. Duplicate rows are sampled together and each get
    the same number of copies. The result is deterministic for the given rows and seed.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in [*values, share, max_copies]
    ):
        raise ValueError(
            "weights, share and max_copies must be finite and not negative"
        )

    rows = to_keyed_rows(docs, "source")
    name = col("row.source").cast("string")
    source = struct(
        name.isNull().alias("unnamed"), coalesce(name, lit("")).alias("name")
    )
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        rows.groupBy(*DOC_KEY, source.alias("source"), size.alias("size")).count()
    )
    sources = sizes.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        count("*").alias("documents"),
    )
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), share, max_copies
    )

    sample_rate = least(try_divide("target", "source_size"), lit(max_copies))
    doc_rates = salted_join(
        sizes, targets, "source", size="documents", by=DOC_KEY
    ).select(
        *DOC_KEY,
        "source",
        "size",
        "source_size",
        "target",
        when(col("size") > 0, sample_rate)
        .otherwise(0)
        .cast(_COPIES_TYPE)
        .alias("expected"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    cumulative = running_total(
        doc_rates, ["source"], ["size", "draw", *DOC_KEY], col("expected"), "sum"
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(10**14)) / 10**14
    interval_end = col("sum") + offset.cast(_COPIES_TYPE)
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")

    plan_cols = ("size", "source_size", "target", "copies")
    plan = cumulative.withColumn("copies", copies).select(*DOC_KEY, *plan_cols)
    return from_keyed_rows(
        join_annotations(rows, plan), **{column: col(column) for column in plan_cols}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, as many times as ``plan_mix`` specifies."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    plan = plan_mix(packed, weights, share=share, max_copies=max_copies, seed=seed)
    return from_keyed_rows(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            (name is None, name or "", float(weight))
            for name, weight in weights.items()
        ]
        schema = "unnamed boolean, name string, weight double"
        weight_lookup = create_local_df(sources.sparkSession, rows, schema)
        weight_lookup = weight_lookup.select(
            struct("unnamed", "name").alias("source"), "weight"
        )
        return sources.join(weight_lookup, "source", "left").fillna({"weight": 0.0})
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    ranked = running_total(sources, [], ["source"], lit(1), "rank")
    return ranked.withColumn("weight", weight).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size").cast("double") * max_copies
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        n_capped, words_left, weight_left = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not weight_left:
            return sources.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            )
        words_per_weight = max(words_per_weight, words_left / weight_left)
        prev_n_capped = n_capped
