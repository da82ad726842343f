"""An exact Jaccard join of documents on their word shingles, by the pigeonhole principle.

Documents with equal sets are reduced to one. ``segment_index`` then gathers all sets that may be
similar in cells, and their whole sets are intersected to verify them. No pair at or above the
threshold is missed. Shingles are compared by their 64-bit hashes.

A text without words, and a row without an id, is linked with nothing. Rows that share an id are
one node of the graph of links, and so lie in one component.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from hailhouse.llm.batches import (
    expand_counts,
    flatten_list_array,
    run_starts,
    split_batches,
    slice_texts,
    to_list_array,
    rebatch_by_key,
)
from hailhouse.llm.components import connected_components, local_connected_components
from hailhouse.llm.documents import (
    DOC_KEY,
    join_annotations,
    to_keyed_rows,
    from_keyed_rows,
    materialize_annotations,
)
from hailhouse.llm.segment_index import find_candidate_cells, find_candidate_entries
from hailhouse.llm.segments import SizeBands, shingle_sets
from hailhouse.llm.skew import salted_join
from hailhouse.llm.tiles import assign_tiles, tile_sides
from hailhouse.sources.scratch import materialize

_ENTRY_SCHEMA = (
    "doc_id long, edition int, n_shingles long, digest binary, home boolean, entry long,"
    " band long, segments long, budget long, signatures array<long>"
)
_COLUMN_BATCH_SIZE = 4096


class JaccardJoin:
    """The links between documents whose sets of shingles are at least ``threshold`` similar.

    A shingle is ``shingle_words`` consecutive words with A-Z in lower case; a shorter text is one
    shingle. Making the join indexes the documents, and its methods verify the candidates.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in [0.01, 1]"
            )
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        self._rows = to_keyed_rows(docs)
        bands = SizeBands(self._ratio)
        texts = self._rows.select(*DOC_KEY, "text")
        entries = materialize(
            texts.mapInArrow(
                lambda batches: _entries(batches, shingle_words, bands), _ENTRY_SCHEMA
            )
        )
        self._documents = entries.where("home").select(*DOC_KEY, "n_shingles", "digest")
        linkable = entries.where(col("digest").isNotNull())
        self._classes = materialize(
            linkable.where("home")
            .groupBy("digest")
            .agg(F.min(struct(*DOC_KEY)).alias("first"), count("*").alias("copies"))
        )
        contested = (
            find_candidate_entries(linkable)
            .groupBy("digest")
            .agg(collect_list(struct("band", "budget", "deep")).alias("entries"))
            .join(self._classes, "digest")
            .select("first.*", "entries")
        )
        self._sets = materialize(_sets(texts, contested, shingle_words))
        self._cells = materialize(find_candidate_cells(self._sets, bands))

    def components(self) -> DataFrame:
        """For each row ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

        The component is the smallest id that links reach, the class that with the same set.
        """
        return self._components().drop("edition")

    def survivors(self) -> DataFrame:
        """The given rows without those whose component has a smaller id."""
        dropped = (
            self._components()
            .where("component_id < doc_id")
            .select(*DOC_KEY)
            .distinct()
        )
        return from_keyed_rows(
            join_annotations(self._rows, materialize_annotations(dropped), "left_anti")
        )

    def pairs(self) -> DataFrame:
        """Every link between two classes, as ``left_id``, ``right_id`` and ``jaccard``.

        In a group of near copies these are many more than ``components`` needs to verify.
        """
        links = self._verify(
            self._cells.withColumn("clique", lit(None).cast("long")), every=True
        )
        return links.distinct()

    def _components(self) -> DataFrame:
        followers = materialize(self._followers())
        members = self._cells.join(
            followers.select("member", "leader"), "member", "left"
        )
        cliques = members.withColumn("clique", coalesce("leader", "member"))
        others = materialize(self._verify(cliques))
        ends = ("left_id", "right_id")
        found = connected_components(
            followers.select(*ends).union(others.select(*ends))
        )
        classes = self._classes.select(
            "digest", col("first.doc_id").alias("node"), "copies"
        )
        linkable = salted_join(
            self._documents.where(col("digest").isNotNull()),
            materialize(classes.join(found, "node", "left")),
            "digest",
            size="copies",
            by=DOC_KEY,
        )
        alone = self._documents.where(col("digest").isNull())
        return linkable.unionByName(alone, allowMissingColumns=True).select(
            *DOC_KEY,
            "n_shingles",
            coalesce("component_id", "node", "doc_id").alias("component_id"),
            coalesce("node", "doc_id").alias("class_id"),
        )

    def _followers(self) -> DataFrame:
        """The sets that are similar to the highest of their leaders.

        The followers of one leader are connected through it and need no comparing.
        """
        choices = materialize(
            self._cells.groupBy("member")
            .agg(F.max(struct("rank", "cell"))["cell"].alias("leader"))
            .where("leader != member")
        )
        leaders = self._sets.selectExpr(
            "member leader", "node right_id", "shingles theirs"
        )
        leaders = materialize(leaders.join(choices.groupBy("leader").count(), "leader"))
        pairs = salted_join(
            choices.join(self._sets, "member"),
            leaders,
            "leader",
            size="count",
            by=["member"],
        )
        common = size(array_intersect("shingles", "theirs")).cast("long")
        similar = _is_similar(common, col("size") + size("theirs"), self._ratio)
        return pairs.where(similar).selectExpr(
            "member", "leader", "node AS left_id", "right_id"
        )

    def _verify(self, members: DataFrame, every: bool = False) -> DataFrame:
        ratio = self._ratio
        sized = members.join(self._sets, "member").select(
            "cell", "member", "clique", "size"
        )
        tiles = assign_tiles(
            materialize(sized), self._sets.select("member", "node", "shingles")
        )
        return tiles.mapInArrow(
            lambda batches: _find_edges(batches, ratio, every),
            "left_id long, right_id long, jaccard double",
        )


def _is_similar(common, both_sizes, ratio: Fraction):
    """Whether intersection over union reaches the ratio; for columns and for arrays."""
    return (
        common * (ratio.numerator + ratio.denominator) >= both_sizes * ratio.numerator
    )


def _entries(
    batches: Iterable[pa.RecordBatch], shingle_words: int, bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Each document's one or two entries; it has no digest if it cannot be linked."""
    for batch in split_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], shingle_words)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())
        ]
        unlinkable = (sizes == 0) | np.asarray(batch["doc_id"].is_null())
        owner, band = bands.entries(sizes)
        entry, place = expand_counts(sizes[owner])
        signatures, _ = bands.signatures(
            shingles[bounds[owner][entry] + place], sizes[owner], band
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(owner) for name in DOC_KEY},
                "n_shingles": sizes[owner],
                "digest": pa.array(digests, pa.binary(), mask=unlinkable).take(owner),
                "home": np.isin(np.arange(len(owner)), run_starts(owner)),
                "entry": np.frombuffer(b"".join(digests), np.int64)[2 * owner] ^ band,
                "band": band,
                "segments": bands.segments[band],
                "budget": bands.budget(sizes[owner], band),
                "signatures": to_list_array(
                    signatures.view(np.int64), bands.segments[band]
                ),
            }
        )


def _sets(texts: DataFrame, contested: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of the contested classes, each numbered as a ``member`` of the index."""

    @arrow_udf("array<long>")
    def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_texts(batch):
                shingles, sizes = shingle_sets(batch[rows], shingle_words)
                yield to_list_array(shingles.view(np.int64), sizes)

    return (
        join_annotations(texts, materialize_annotations(contested), "inner")
        .dropDuplicates(list(DOC_KEY))
        .select(
            col("doc_id").alias("node"),
            "entries",
            shingles_of("text").alias("shingles"),
        )
        .withColumn("size", size("shingles").cast("long"))
        .withColumn("member", monotonically_increasing_id())
    )


def _find_edges(
    batches: Iterable[pa.RecordBatch], ratio: Fraction, every: bool
) -> Iterator[pa.RecordBatch]:
    """Every link in each tile, or else as few edges as connect the same documents."""
    for batch in rebatch_by_key(batches, "tile"):
        shingles, offsets = flatten_list_array(batch["shingles"])
        nodes = batch["node"].to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        for left, right in tile_sides(batch):
            common = _intersection_sizes(shingles, offsets, left, right)
            both_sizes = np.add.outer(sizes[left], sizes[right])
            similar = _is_similar(common, both_sizes, ratio)
            a, b = np.nonzero(np.triu(similar, 1) if left == right else similar)
            if not len(a):
                continue
            ends = np.sort([nodes[left][a], nodes[right][b]], axis=0)
            jaccard = common[a, b] / (both_sizes[a, b] - common[a, b])
            if not every:
                ends = local_connected_components(*ends)
                jaccard = pa.nulls(len(ends[0]), pa.float64())
            yield pa.record_batch(
                {"left_id": ends[0], "right_id": ends[1], "jaccard": jaccard}
            )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """The sizes of all intersections in a tile, as a product of 0/1 matrices of shared shingles."""
    bounds = offsets[left.start : right.stop + 1]
    _, column, holders = np.unique(
        shingles[bounds[0] : bounds[-1]], return_inverse=True, return_counts=True
    )
    shared = holders[column] > 1
    row = expand_counts(np.diff(bounds))[0][shared]
    column = (np.cumsum(holders > 1) - 1)[column[shared]]
    columns = np.count_nonzero(holders > 1)
    common = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    for first in range(0, columns, _COLUMN_BATCH_SIZE):
        holds = np.zeros(
            (len(bounds) - 1, min(_COLUMN_BATCH_SIZE, columns - first)), np.float32
        )
        inside = (column >= first) & (column < first + _COLUMN_BATCH_SIZE)
        holds[row[inside], column[inside] - first] = 1
        common += (holds[: len(common)] @ holds[right.start - left.start :].T).astype(
            np.int64
        )
    return common
