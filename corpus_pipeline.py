"""Build packed training sequences from raw documents: language filtering, exact and near deduplication, packing.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage except the last
preserves its input schema. Empty input produces empty output. Deduplication is keyed on ``doc_id``: rows with the
same ID are kept or dropped together, and rows with a null ID are always kept.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.chunk_dedup import drop_exact_duplicates
from martwright.llm.minhash_dedup import drop_near_duplicates
from martwright.llm.queries import (
    train_language_model,
    build_packing_manifest,
    read_table,
)
from martwright.sources.scratch import materialize, release_materialized


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and drop texts that are null, have no letters or match no language clearly.

    If no documents are labeled, there is nothing to train on and all of them are kept.
    """
    model = train_language_model(docs)
    return model.drop_unidentified(docs) if model.languages else docs


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace. Keep the longest text, then the lowest ID; null counts as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts that are null or have no words form one cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null text contributes only its end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is materialized as Parquet and released once the next stage has read it, so at most two are on disk.
    """
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        if previous_df is not source_df:
            release_materialized(previous_df)
    return docs
