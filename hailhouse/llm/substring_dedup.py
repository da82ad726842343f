"""Exact substring deduplication across documents using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is the smallest hash of the shorter
n-grams in it. Identical windows share a minimiser, as do most adjacent windows. Consecutive
windows with the same minimiser form a super-k-mer, which is shuffled to that minimiser's bucket as
one packed string. Each bucket sorts its windows bytewise to find exactly which documents contain
them. Minimisers are counted first, so a super-k-mer whose minimiser occurs in only one document is
not shuffled.

Oversized buckets are split. A window that matches an earlier copy in its sub-bucket is a confirmed
duplicate. The rest are retried with longer minimisers, up to the whole window, to separate windows
that only share a common phrase.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from hailhouse.llm.batches import (
    expand_counts,
    run_lengths,
    run_starts,
    split_batches,
    slice_texts,
    rebatch_by_key,
)
from hailhouse.llm.documents import (
    DOC_KEY,
    join_annotations,
    to_keyed_rows,
    from_keyed_rows,
    materialize_annotations,
)
from hailhouse.llm.skew import salted_join
from hailhouse.llm.words import Words, ngram_hashes
from hailhouse.sources.scratch import materialize

BUCKET_ROWS = 256

# A passage is all or part of a document, starting at word index ``offset``.
_PASSAGE_KEY = (*DOC_KEY, "offset")
_PASSAGE_DDL = "doc_id long, edition int, offset long"


def find_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the maximal word spans ``[start, end)`` covered by duplicate windows.

    A window of ``window`` words is a duplicate if the same word sequence occurs in a document
    with a smaller id. Repeats within one document, whitespace differences and rows with a null id
    are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passages = to_keyed_rows(docs).where(col("doc_id").isNotNull())
    passages = passages.select(*DOC_KEY, lit(0).cast("long").alias("offset"), "text")
    duplicates = None
    minimiser_lengths = chain(
        [max(1, window // 6), max(1, window * 4 // 5)], repeat(window)
    )
    for attempt, minimiser_length in enumerate(minimiser_lengths):
        results = materialize(
            _run_dedup_round(passages, window, minimiser_length, attempt)
        )
        new_duplicates = results.where(col("text").isNull())
        duplicates = (
            new_duplicates if duplicates is None else duplicates.union(new_duplicates)
        )
        passages = results.where(col("text").isNotNull()).select(*_PASSAGE_KEY, "text")
        if passages.isEmpty():
            break

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("offset", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.select(*_PASSAGE_KEY, "end")
        .withColumn("gap", col("offset") > prev_max_end)
        .withColumn("span", count_if("gap").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("offset").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate spans from each ``text`` and add ``n_words`` and ``n_removed``.

    Spans come from ``find_duplicate_spans``. Every row is returned, even if all its text is
    removed, and null text becomes an empty string. Whitespace following a removed span is removed
    with it; all other whitespace is preserved.
    """

    @arrow_udf("text string, n_words long")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for rows in slice_texts(texts):
                yield _without_spans(texts[rows], spans[rows].to_pylist())

    spans = (
        find_duplicate_spans(docs, window)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(array("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_removed"),
        )
    )
    return from_keyed_rows(
        join_annotations(
            to_keyed_rows(docs), materialize_annotations(spans)
        ).withColumn("cut", remove_spans("text", "spans")),
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=zeroifnull("n_removed"),
    )


def _run_dedup_round(
    passages: DataFrame, window: int, minimiser_length: int, attempt: int
) -> DataFrame:
    """Return spans ``[offset, end)``: duplicates have null text, unresolved spans keep theirs."""
    super_kmers = materialize(
        passages.mapInArrow(
            lambda batches: _super_kmers(batches, window, minimiser_length),
            f"{_PASSAGE_DDL}, first int, words int, minimiser long",
        )
    )
    shared_minimisers = (
        super_kmers.groupBy("minimiser")
        .agg(
            count("*").alias("rows"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .where("shared")
    )
    kmer_key = (*_PASSAGE_KEY, "first")
    sub_bucket = pmod(
        xxhash64(lit(attempt), *kmer_key), ceil(col("rows") / BUCKET_ROWS)
    )
    candidate = struct(
        "first",
        "words",
        xxhash64("minimiser", sub_bucket).alias("bucket"),
        (col("rows") > BUCKET_ROWS).alias("split"),
    )
    # A single-column key lets deduplication and the join share one shuffle of the texts.
    passage_key = concat_ws("/", *_PASSAGE_KEY).alias("passage")
    candidates = (
        salted_join(
            super_kmers,
            materialize(shared_minimisers),
            "minimiser",
            size="rows",
            by=kmer_key,
        )
        .groupBy(passage_key)
        .agg(collect_set(candidate).alias("cuts"))
    )
    return (
        passages.select(passage_key, "*")
        .dropDuplicates(["passage"])
        .join(candidates, "passage")
        .mapInArrow(
            _pack_super_kmers,
            f"{_PASSAGE_DDL}, text string, bucket long, split boolean",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _sort_windows(batches, window),
            f"{_PASSAGE_DDL}, end long, text string",
        )
    )


def _super_kmers(
    batches: Iterable[pa.RecordBatch], window: int, minimiser_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position and minimiser of each super-k-mer, capped at two windows in length."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        min_hashes = ngram_hashes(words.hashes(), minimiser_length)
        covered = minimiser_length
        while step := min(covered - minimiser_length + 1, window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        row, first_word = expand_counts(np.maximum(words.counts - window + 1, 0))
        minimisers = min_hashes[words.firsts[row] + first_word].view(np.int64)
        starts = np.flatnonzero(
            expand_counts(run_lengths(row, minimisers))[1] % window == 0
        )
        yield pa.record_batch(
            {
                **_passage_key_columns(batch, row[starts], 0),
                "first": first_word[starts].astype(np.int32),
                "words": (np.diff(starts, append=len(row)) + window - 1).astype(
                    np.int32
                ),
                "minimiser": minimisers[starts],
            }
        )


def _pack_super_kmers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each passage's candidate super-k-mers as words joined by single spaces."""
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        words = Words(
            pa.array([b" ".join(text.split()) for text in texts], pa.large_binary())
        )
        row, super_kmers = (
            expand_counts(np.diff(batch["cuts"].offsets))[0],
            batch["cuts"].flatten(),
        )
        first_word = super_kmers.field("first").to_numpy()
        packed = words.passages(
            words.firsts[row] + first_word, super_kmers.field("words").to_numpy()
        )
        bucket_cols = {name: super_kmers.field(name) for name in ("bucket", "split")}
        yield pa.record_batch(
            {
                **_passage_key_columns(batch, row, first_word),
                "text": _as_text(packed),
                **bucket_cols,
            }
        )


def _sort_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(split_batches(batches), "bucket"):
        words = Words(batch["text"])
        row, first_word = expand_counts(words.counts - window + 1)
        windows = words.passages(words.firsts[row] + first_word, window)
        rank = pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64)
        doc_id = batch["doc_id"].to_numpy()[row]
        min_doc_id = np.full(len(rank) + 1, doc_id.max())
        np.minimum.at(min_doc_id, rank, doc_id)
        is_duplicate = doc_id > min_doc_id[rank]

        starts = run_starts(row, is_duplicate)
        lengths = run_lengths(row, is_duplicate) + window - 1
        should_emit = is_duplicate[starts] | np.asarray(batch["split"])[row[starts]]
        starts = starts[should_emit]
        lengths = lengths[should_emit]
        texts = words.passages(words.firsts[row[starts]] + first_word[starts], lengths)
        key_cols = _passage_key_columns(batch, row[starts], first_word[starts])
        unresolved = pc.if_else(is_duplicate[starts], None, _as_text(texts))
        yield pa.record_batch(
            {**key_cols, "end": key_cols["offset"] + lengths, "text": unresolved}
        )


def _passage_key_columns(
    batch: pa.RecordBatch, rows: np.ndarray, shift: np.ndarray | int
) -> dict:
    offsets = batch["offset"].to_numpy()[rows] + shift
    return {**{name: batch[name].take(rows) for name in DOC_KEY}, "offset": offsets}


def _as_text(values: pa.Array) -> pa.Array:
    return values.cast(pa.binary()).view(pa.string())


def _without_spans(
    texts: pa.Array, spans: list[list[list[int]] | None]
) -> pa.StructArray:
    words = Words(texts)
    results = texts.cast(pa.binary()).to_pylist()
    for row, text in enumerate(results):
        if spans[row]:
            starts = words.starts[words.firsts[row] :][: words.counts[row]]
            starts = np.append(
                starts - starts[0] + len(text) - len(text.lstrip()), len(text)
            )
            bounds = [0, *starts[spans[row]].ravel(), len(text)]
            results[row] = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
    cleaned_texts = _as_text(pa.array(results, pa.binary()))
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts], ["text", "n_words"]
    )
