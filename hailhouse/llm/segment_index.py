"""Inverted index over set segments that generates candidate cells for a Jaccard join.

Signature frequencies are counted first. Most sets can cover their whole difference budget with
unique segments, so they have no match and are pruned. The rest are indexed. Sets that cannot avoid
long posting lists also index the one-deletion neighbourhoods of their segments, which lets each
rare segment cover twice as much of the budget. In each pair, the set with the lower probe cost is
responsible for finding the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, struct, when

from hailhouse.llm.batches import (
    expand_counts,
    flatten_list_array,
    coalesce_batches,
    run_lengths,
    run_starts,
    run_slices,
    slice_by_size,
    to_list_array,
    rebatch_by_key,
)
from hailhouse.llm.segments import SizeBands, allocate_budget
from hailhouse.llm.skew import salted_join
from hailhouse.llm.words import mix
from hailhouse.sources.scratch import materialize

MAX_SHORT_LIST_SIZE = 8

_SIGNATURES_PER_BUCKET = 1 << 19
_CENSUS_BYTES = 1 << 22
_SHINGLE_BATCH_SIZE = 1 << 18
# Sets without deletion neighbourhoods cannot be found through them, so they must rank below all
# sets that have them.
_DEEP_RANK = 1 << 50


def find_candidate_entries(entries: DataFrame) -> DataFrame:
    """Return entries that may have a match, flagged ``deep`` if they need deletion neighbourhoods.

    Signatures are truncated to 32 bits and shuffled to their buckets in arrays. Collisions can
    only overestimate a signature's frequency, so no match is lost.
    """
    total_segments = entries.agg(F.sum("segments")).first()[0] or 0
    shuffle_partitions = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(4 * shuffle_partitions, total_segments // _SIGNATURES_PER_BUCKET)
    shared_counts = (
        entries.select("entry", "signatures")
        .mapInArrow(
            lambda batches: _bucket_signatures(batches, buckets),
            "bucket long, signatures array<int>, entries array<long>",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_shared_signatures, "entry long, shared long, crowded long")
        .groupBy("entry")
        .agg(F.sum("shared").alias("shared"), F.sum("crowded").alias("crowded"))
    )
    slack = col("segments") - col("budget")
    return (
        entries.select("entry", "digest", "band", "segments", "budget")
        .distinct()
        .join(shared_counts, "entry")
        .where(col("shared") > slack)
        .select("digest", "band", "budget", (col("crowded") > slack).alias("deep"))
    )


def find_candidate_cells(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Group sets into candidate cells so that any two similar sets share at least one ``cell``.

    A cell is keyed by its leader and merges all posting lists with that leader. A list's leader
    is the ``member`` with the highest ``rank`` (probe cost), which in a group of near duplicates
    is the most representative one.
    """
    postings = sets.select("member", "shingles", inline("entries")).mapInArrow(
        lambda batches: _build_postings(batches, bands),
        "member long, band long, budget long, deep boolean, segment int, whole boolean, key long",
    )
    key_counts = (
        postings.groupBy("key")
        .agg(count_if("whole").alias("wholes"), count("*").alias("postings"))
        .where("wholes > 0 AND postings > 1")
    )
    probe_plan = materialize(
        salted_join(
            postings, materialize(key_counts), "key", size="postings", by=["member"]
        )
        .repartition("member")
        .sortWithinPartitions("member", "band")
        .mapInArrow(
            lambda batches: _plan_probes(batches, bands),
            "list long, member long, rank long, seeks boolean, listed boolean",
        )
    )
    rank = col("rank")
    list_stats = (
        probe_plan.groupBy("list")
        .agg(
            count("*").alias("visits"),
            F.min(when(col("seeks"), rank)).alias("lowest_seeker"),
            F.max(when(col("listed"), rank)).alias("highest_listed"),
            F.max(struct("rank", "member")).alias("leader"),
        )
        .where("visits > 1 AND lowest_seeker <= highest_listed")
    )
    return (
        salted_join(
            probe_plan, materialize(list_stats), "list", size="visits", by=["member"]
        )
        .where("seeks AND rank <= highest_listed OR listed AND rank >= lowest_seeker")
        .groupBy(col("leader.member").alias("cell"), "member")
        .agg(F.max("leader.rank").alias("rank"))
    )


def _bucket_signatures(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition signatures, salting long posting lists into chunks that still count as long."""
    for batch in coalesce_batches(batches, _CENSUS_BYTES):
        batch = batch.take(np.unique(batch["entry"].to_numpy(), return_index=True)[1])
        signatures, offsets = flatten_list_array(batch["signatures"])
        order = np.argsort(signatures)
        signatures = signatures[order].view(np.uint64)
        entries = np.repeat(batch["entry"].to_numpy(), np.diff(offsets))[order]

        lengths = run_lengths(signatures)
        run_idx, pos = expand_counts(lengths)
        chunk_idx = np.minimum(pos, lengths[run_idx] - MAX_SHORT_LIST_SIZE - 1).clip(
            0
        ) // (MAX_SHORT_LIST_SIZE + 1)
        salt = entries[
            np.arange(len(pos)) - pos + chunk_idx * (MAX_SHORT_LIST_SIZE + 1)
        ]
        signatures = mix(signatures + np.where(chunk_idx > 0, salt, 0).view(np.uint64))

        bucket_ids = ((signatures >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        order = np.lexsort([entries, bucket_ids])
        bucket_ids, lengths = bucket_ids[order], run_lengths(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[run_starts(bucket_ids)],
                "signatures": to_list_array(
                    signatures[order].astype(np.int32), lengths
                ),
                "entries": to_list_array(entries[order], lengths),
            }
        )


def _count_shared_signatures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial per-entry counts of shared signatures and of those in long posting lists.

    For the current bucket, only the first few entries of each list are buffered across batches.
    """
    keys = entries = np.zeros(0, np.int64)
    for batch in chain(coalesce_batches(batches, _CENSUS_BYTES), [None]):
        current_bucket = -1
        if batch is not None:
            signatures, offsets = flatten_list_array(batch["signatures"])
            bucket_ids = np.repeat(batch["bucket"].to_numpy(), np.diff(offsets))
            keys = np.append(keys, bucket_ids << 32 | signatures.view(np.uint32))
            entries = np.append(entries, flatten_list_array(batch["entries"])[0])
            current_bucket = bucket_ids[-1]
        order = np.lexsort([entries, keys])
        order = order[run_starts(keys[order], entries[order])]
        keys, entries, lengths = keys[order], entries[order], run_lengths(keys[order])
        run_idx, pos = expand_counts(lengths)
        is_buffered = (keys >> 32 == current_bucket) & (pos <= MAX_SHORT_LIST_SIZE)
        is_shared = (lengths[run_idx] > 1) & ~is_buffered
        entry_ids, entry_idx = np.unique(entries[is_shared], return_inverse=True)
        long_list_counts = np.bincount(
            entry_idx[lengths[run_idx[is_shared]] > MAX_SHORT_LIST_SIZE],
            minlength=len(entry_ids),
        )
        yield pa.record_batch(
            {
                "entry": entry_ids,
                "shared": np.bincount(entry_idx),
                "crowded": long_list_counts,
            }
        )
        keys = keys[is_buffered]
        entries = entries[is_buffered]


def _build_postings(
    batches: Iterable[pa.RecordBatch], bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each whole segment and, for deep entries, each one-deletion variant."""
    for input_batch in batches:
        for rows in slice_by_size(
            np.diff(input_batch["shingles"].offsets), _SHINGLE_BATCH_SIZE
        ):
            batch = input_batch[rows]
            shingles, offsets = flatten_list_array(batch["shingles"])
            band = batch["band"].to_numpy()
            sizes = np.diff(offsets)
            signatures, signature_idx = bands.signatures(
                shingles.view(np.uint64), sizes, band
            )
            is_deep = np.repeat(np.asarray(batch["deep"]), sizes)
            index = np.concatenate([np.arange(len(signatures)), signature_idx[is_deep]])
            keys = signatures.view(np.int64)[index]
            keys[len(signatures) :] -= shingles[is_deep]
            entry_idx, segment_idx = expand_counts(bands.segments[band])
            yield (
                batch.drop_columns("shingles")
                .take(entry_idx[index])
                .append_column("segment", pa.array(segment_idx[index], pa.int32()))
                .append_column(
                    "whole", pa.array(np.arange(len(index)) < len(signatures))
                )
                .append_column("key", pa.array(keys))
            )


def _plan_probes(
    batches: Iterable[pa.RecordBatch], bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Allocate each entry's budget and yield the posting lists it probes or is indexed in.

    Each key has three lists: whole segments probing whole segments, whole segments probing
    deletion variants, and deletion variants probing whole segments.
    """
    for batch in rebatch_by_key(batches, "member"):
        hits = {name: np.asarray(batch[name]) for name in batch.schema.names}
        is_whole = hits["whole"]
        num_variants = hits["postings"] - hits["wholes"]
        num_exact = np.where(is_whole, hits["wholes"] - 1, 0)
        num_near = np.where(is_whole, num_variants, hits["wholes"])
        level, rank = np.zeros((2, len(batch)), np.int64)
        for rows in run_slices(hits["member"], hits["band"]):
            segment_idx = hits["segment"][rows]
            num_segments = bands.segments[hits["band"][rows.start]]
            is_deep = hits["deep"][rows.start]
            near_costs = (
                np.bincount(segment_idx, num_near[rows], num_segments)
                if is_deep
                else np.full(num_segments, np.inf)
            )
            exact_costs = np.bincount(segment_idx, num_exact[rows], num_segments)
            level[rows] = allocate_budget(
                exact_costs, near_costs, hits["budget"][rows.start]
            )[segment_idx]
            cost = num_exact[rows] @ (level[rows] > 0) + num_near[rows] @ (
                level[rows] > 1
            )
            rank[rows] = cost + _DEEP_RANK * is_deep

        list_masks = (
            (num_exact > 0, level > 0, is_whole),
            (num_near > 0, is_whole & (level > 1), ~is_whole),
            (num_near > 0, ~is_whole & (level > 1), is_whole),
        )
        for list_type, (has_matches, is_probe, is_indexed) in enumerate(list_masks):
            columns = {
                "list": hits["key"] + list_type,
                "member": hits["member"],
                "rank": rank,
            }
            probe_plan = pa.record_batch(
                {**columns, "seeks": is_probe, "listed": is_indexed}
            )
            yield probe_plan.filter(has_matches & (is_probe | is_indexed))
