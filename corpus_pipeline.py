"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
kept and ``sf_dir`` the folder of stored tables, and returns a DataFrame.  All
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch.llm import mixing, packing, quality_classifier, quality_rules, simhash
from depwatch.llm.queries import GOOD_SCORE, rank_file
from depwatch.llm.storage import stored
from depwatch.sources.tables import read_table


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the isolation forest reject."""
    return quality_rules.passing(docs, read_table(spark, sf_dir, "labels"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores as bad.

    The classifier learns from the stored documents, as hardly any bad example is left in ``docs``.
    """
    model = quality_classifier.learn(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, whole_rows=True)
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Groups are found on a hash of doc_id and text, so a null or repeated doc_id
    neither loses a text nor joins different ones; of repeated rows one stays.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(chosen, "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source to its weight in the training mix."""
    return mixing.mix(docs, mixing.tempered_weights(mixing.source_sizes(docs))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack(docs, rank_file())


STAGES = [
    ("quality rules", passing_rules),
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("mixing sources", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
