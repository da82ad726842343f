"""Exact deduplication against a persistent digest index.

Two texts are duplicates if they are identical after collapsing each whitespace run to one space.
The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each new batch is
deduplicated by digest and checked with a sort-merge anti-join that does not shuffle the index,
then the new digests are appended. Only DataFrame and SQL operations are used.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from hailhouse.llm.documents import to_keyed_rows, from_keyed_rows
from hailhouse.llm.skew import salted_join
from hailhouse.sources.scratch import materialize, create_scratch_dir
from hailhouse.sources.storage import Storage

# Matches every whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class DigestIndex:
    """A persistent index mapping the digest of each ingested text to its canonical row id.

    The index is stored under ``path`` and supports one writer at a time. The bucket count is
    fixed on creation and defaults to the session's number of shuffle partitions; aim for a few
    million digests per bucket. Ingestion is idempotent: rerunning a batch, even after a partial
    failure, appends only the missing digests and gives the same results.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        storage = Storage(spark, path)
        marker_path = f"{path}/_buckets"
        if not storage.exists(marker_path):
            shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
            storage.write_text(marker_path, str(buckets or shuffle_partitions))
        self.buckets = int(storage.read_text(marker_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )
        location = storage.qualified(path)
        self._spark = spark
        self._table = (
            f"digest_index_{sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint)"
            " USING parquet OPTIONS (path = :location)"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS",
            args={"location": location},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty temporary index that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "digests"))

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every index entry."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return groups.join(self.entries(), "digest", "left_anti")

    def admit(self, groups: DataFrame) -> None:
        """Append the digests that are not yet indexed, each with its ``doc_id``.

        ``groups`` must have one row per digest. Materialize it first, or Spark pushes the
        anti-join below the deduplication step.
        """
        new_entries = self.unseen(groups.select("digest", "doc_id"))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)

    def with_keepers(self, groups: DataFrame) -> DataFrame:
        """Add ``keep_id`` from the index, returning one row per indexed ``digest``.

        The result is deduplicated because retrying an interrupted append may write an entry twice.
        """
        return groups.join(self.entries(), "digest").dropDuplicates(["digest"])


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes, with whitespace runs collapsed to one space."""
    return unhex(sha2(regexp_replace(text, _IRREGULAR_WHITESPACE, " "), 256))


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and flag which of its rows to keep. No text is shuffled.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text),
    ``kept`` and ``digest``. Among duplicates, the row indexed first is kept; within a batch, the
    one with the smallest id, nulls last. Exactly one of several fully identical rows is kept.
    """
    rows = materialize(
        to_keyed_rows(docs).select(
            "doc_id",
            text_digest(col("text")).alias("digest"),
            monotonically_increasing_id().alias("place"),
        )
    )
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("place", _id_order()).alias("first_place"),
        count("*").alias("group_size"),
    )
    groups = materialize(groups)
    index.admit(groups)
    indexed_groups = materialize(index.with_keepers(groups.drop("doc_id")))
    is_kept = _is_canonical() & (col("place") == col("first_place"))
    return salted_join(
        rows, indexed_groups, "digest", size="group_size", by=["place"]
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return the rows that ``find_exact_duplicates`` would keep.

    Indexing shuffles only digests; full rows are shuffled when the result is evaluated. Map-side
    aggregation ensures that a heavily duplicated text is shuffled only once per task.
    """
    unique_rows = (
        to_keyed_rows(docs)
        .groupBy(text_digest(col("text")).alias("digest"))
        .agg(F.min("doc_id").alias("doc_id"), min_by("row", _id_order()).alias("row"))
    )
    index.admit(materialize(unique_rows.drop("row")))
    return from_keyed_rows(index.with_keepers(unique_rows).where(_is_canonical()))


def _id_order() -> Column:
    return coalesce("doc_id", lit(2**63 - 1))


def _is_canonical() -> Column:
    return col("doc_id").eqNullSafe(col("keep_id"))
