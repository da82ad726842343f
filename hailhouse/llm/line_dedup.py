"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Identical lines are deduplicated to their first occurrence. Each unique line then emits all its
variants within the edit bound as hashed join keys. The edit distance to the earliest matching
line is verified, and the later line is removed. A line that shares no piece with any other line
cannot be a near-duplicate, so its variants are not generated.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from hailhouse.llm.batches import coalesce_batches, split_batches, to_list_array
from hailhouse.llm.documents import (
    DOC_KEY,
    join_annotations,
    to_keyed_rows,
    from_keyed_rows,
    materialize_annotations,
)
from hailhouse.llm.neighbourhoods import EditBound
from hailhouse.llm.skew import salted_join
from hailhouse.sources.scratch import materialize

_LINE_KEY = (*DOC_KEY, "line_no")
_VARIANT_BYTES = 1 << 21


def find_duplicate_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Return the zero-based ``line_no`` and an ``exact`` flag for each repeat of an earlier line.

    Lines are split on line feeds and ordered by document id and line number. Matching uses the
    original input, so a line is flagged even if the earlier line is itself a duplicate. Whitespace
    is ignored, blank lines are never flagged, and rows with a null id are skipped. Different texts
    with the same id are ordered by their hash.
    """
    texts = (
        to_keyed_rows(docs).where(col("doc_id").isNotNull()).select(*DOC_KEY, "text")
    )
    lines = materialize(
        texts.mapInArrow(
            lambda batches: _hash_lines(batches, bound),
            "doc_id long, edition int, line_no int, digest binary, pieces array<long>",
        )
    )
    unique_lines = materialize(
        lines.groupBy("digest").agg(
            F.min(struct(*_LINE_KEY)).alias("first"),
            count("*").alias("copies"),
            first("pieces").alias("pieces"),
        )
    )
    duplicated = unique_lines.where("copies > 1").drop("pieces")
    exact_duplicates = (
        salted_join(
            lines.drop("pieces"),
            duplicated,
            "digest",
            size="copies",
            by=_LINE_KEY,
            merge=True,
        )
        .where(struct(*_LINE_KEY) != col("first"))
        .select(*_LINE_KEY, lit(True).alias("exact"))
    )
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(unique_lines, texts), bound
    )
    return exact_duplicates.union(near_duplicates.select(*_LINE_KEY, lit(False)))


def remove_duplicate_lines(
    docs: DataFrame, bound: EditBound = EditBound()
) -> DataFrame:
    """Remove the lines flagged by ``find_duplicate_lines`` from each ``text``.

    Adds ``n_lines``, ``n_exact`` and ``n_near``. Every row is returned, even if all its lines are
    removed. A null text becomes one empty line.
    """
    duplicates = (
        find_duplicate_lines(docs, bound)
        .groupBy(*DOC_KEY)
        .agg(
            collect_set(when(col("exact"), col("line_no"))).alias("exact"),
            collect_set(when(~col("exact"), col("line_no"))).alias("near"),
        )
    )
    kept_idx = array_except(
        sequence(lit(0), size("lines") - 1), concat("exact", "near")
    )
    deduped_text = array_join(transform(kept_idx, lambda idx: col("lines")[idx]), "\n")
    return from_keyed_rows(
        join_annotations(
            to_keyed_rows(docs), materialize_annotations(duplicates)
        ).withColumn("lines", split("text", "\n")),
        text=coalesce(deduped_text, "text"),
        n_lines=size("lines"),
        n_exact=zeroifnull(array_size("exact")),
        n_near=zeroifnull(array_size("near")),
    )


def _hash_lines(
    batches: Iterable[pa.RecordBatch], bound: EditBound
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, line_numbers, digests, pieces = [], [], [], []
        for row_idx, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for line_no, line in enumerate(text.split(b"\n")):
                if units := bound.units(line):
                    row_indices.append(row_idx)
                    line_numbers.append(line_no)
                    digests.append(xxh3_128_digest(b" ".join(units)))
                    pieces.append(bound.pieces(units))
        keys = np.array(
            [key for line_pieces in pieces for key in line_pieces], np.uint64
        ).view(np.int64)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(pa.array(row_indices, pa.int32()))
                    for name in DOC_KEY
                },
                "line_no": pa.array(line_numbers, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "pieces": to_list_array(
                    keys, [len(line_pieces) for line_pieces in pieces]
                ),
            }
        )


def _find_candidate_lines(unique_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the unique lines that share a piece with another, with a ``number`` in line order."""
    pieces = unique_lines.select("first.*", explode("pieces").alias("piece"))
    shared_pieces = materialize(pieces.groupBy("piece").count().where("count > 1"))
    candidates = (
        salted_join(
            pieces, shared_pieces, "piece", size="count", by=_LINE_KEY, merge=True
        )
        .groupBy(*DOC_KEY)
        .agg(collect_set("line_no").alias("wanted"))
    )
    lines = (
        join_annotations(texts, materialize_annotations(candidates), "inner")
        .select(*DOC_KEY, "wanted", split("text", "\n").alias("lines"))
        .select(*DOC_KEY, "lines", explode("wanted").alias("line_no"))
        .select(*_LINE_KEY, col("lines")[col("line_no")].cast("binary").alias("line"))
        .distinct()
    )
    return materialize(
        lines.orderBy(*_LINE_KEY).withColumn("number", monotonically_increasing_id())
    )


def _find_near_duplicates(lines: DataFrame, bound: EditBound) -> DataFrame:
    def generate_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line_id, line in zip(
                batch["number"].to_pylist(), batch["line"].to_pylist()
            ):
                for keys in bound.variants(bound.units(line)):
                    line_ids = np.full(len(keys), line_id)
                    yield pa.record_batch(
                        {"variant": keys.view(np.int64), "number": line_ids}
                    )

    @arrow_udf("boolean")
    def is_near_duplicate(later: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(
            map(bound.holds, later.to_pylist(), earlier.to_pylist()), pa.bool_()
        )

    variants = lines.select("number", "line").mapInArrow(
        lambda batches: coalesce_batches(generate_variants(batches), _VARIANT_BYTES),
        "variant long, number long",
    )
    shared_variants = materialize(
        variants.groupBy("variant")
        .agg(F.min("number").alias("earliest"), count("*").alias("holders"))
        .where("holders > 1")
    )
    matches = materialize(
        salted_join(
            variants,
            shared_variants,
            "variant",
            size="holders",
            by=["number"],
            merge=True,
        )
        .where("earliest < number")
        .groupBy("number")
        .agg(F.min("earliest").alias("earliest"))
    )
    originals = lines.selectExpr("number AS earliest", "line AS original")
    originals = materialize(
        originals.join(matches.groupBy("earliest").count(), "earliest")
    )
    later_lines = matches.join(lines, "number")
    pairs = salted_join(later_lines, originals, "earliest", size="count", by=["number"])
    return pairs.where(is_near_duplicate("line", "original"))
