"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. Every stage except the last returns document rows.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hailhouse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from hailhouse.llm.jaccard_join import JaccardJoin
from hailhouse.llm.mixing import mix_sources
from hailhouse.llm.quality import filter_by_quality
from hailhouse.llm.queries import SCORE_THRESHOLD, SOURCE_WEIGHTS, quality_model
from hailhouse.llm.tokenization import encode_documents
from hailhouse.plans.inputs import table
from hailhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all that have no words."""
    return filter_by_quality(docs, quality_model(docs, sf_dir), SCORE_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs, DigestIndex.scratch(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to weights of 5, 2 and 1, with at most three copies of each row."""
    return mix_sources(docs, SOURCE_WEIGHTS, max_copies=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids and verify the round trip."""
    return encode_documents(docs, verify=True).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
