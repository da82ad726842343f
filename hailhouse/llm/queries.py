"""Predefined queries, ``query(spark, data_dir)``, each applying one operator to a whole table.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding), each at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, crc32, length, lit, lower

from hailhouse.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    sharding,
    substring_dedup,
    tokenization,
    toxicity,
)
from hailhouse.plans.inputs import table
from hailhouse.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
SCORE_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a data mix the size of the corpus.

    Source weights cycle through 5, 2 and 1, and each document is sampled at most three times.
    """
    plan = mixing.plan_mix(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_copies=3
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded = tokenization.encode_documents(
        table(spark, data_dir, "documents"), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, using a new digest index."""
    index = exact_dedup.DigestIndex.scratch(spark)
    dedup_results = exact_dedup.find_exact_duplicates(
        table(spark, data_dir, "documents"), index
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight shards and return their assignments for eight and nine shards."""
    tree = sharding.build_uniform_tree(regions=2, racks_per_region=2, shards_per_rack=2)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = sharding.write_shards(
        docs, f"{create_scratch_dir(spark, 'shards')}/documents", tree
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(
            col("doc_id").cast("long"), sharding.add_shard(tree)
        ).alias("grown_shard"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and cluster at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), threshold=0.95
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = table(spark, data_dir, "documents")
    return jaccard_join.JaccardJoin(docs, shingle_words=3, threshold=0.9).components()


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line."""
    cleaned = line_dedup.remove_duplicate_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_exact", "n_near")


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and summarize the remaining text."""
    cleaned = substring_dedup.remove_duplicate_spans(
        table(spark, data_dir, "documents"), window=50
    )
    cleaned_digest = exact_dedup.text_digest(btrim("text", lit(" \t\n\v\f\r")))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        lower(F.hex(cleaned_digest)).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, data_dir))
    return _predictions(scored, _is_quality_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = toxicity.fit_toxicity_model(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    return _predictions(toxicity.score_toxicity(docs, model), held_out)


def quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.where(~_is_quality_holdout()))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    predictions = scored.withColumns({"held_out": held_out, "predicted": predicted})
    return predictions.select("doc_id", "held_out", "score", "predicted")
