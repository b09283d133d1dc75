"""The corpus operators applied to whole stored tables with production settings.

Each job takes the session and the folder that holds the tables and returns its
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch.llm import (decontamination, html_text, language, mixing, nearest, packing, phrases, quality_classifier,
                          quality_rules, sharding, simhash)
from depwatch.sources.tables import read_table

#: A quality score from which a document counts as good.
GOOD_SCORE = 0.3


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _id_remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a training mix: small sources repeated, large ones thinned, in random order."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(mixing.source_sizes(docs)))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    first = ["doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    added = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), rank_file(), added=added)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by a checksum of the id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(4) == 2
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest.top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them, chosen by a checksum of the id, is held out from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _id_remainder(5) == 0
    scores = quality_classifier.score_quality(docs, quality_classifier.learn(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal size; copies of a text lie side by side."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    placed = sharding.balanced_shards(rows, ["text_hash", "doc_id"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    marked = decontamination.mark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                           read_table(spark, tables_dir, "benchmark"))
    hit, items = decontamination.marked_words(), F.col("contamination.items")
    return marked.select("doc_id", "contamination.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
                         (hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
