"""The corpus pipeline on stored documents, with odd rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depwatch.llm import simhash
from depwatch.llm.storage import stored

PROSE = ("The old mill by the river was sold last spring, and its new owners have since begun to repair the wheel, "
         "the roof and most of the windows that a storm had broken years ago.")


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    """Stored documents, repeated and keyless rows, and extra columns with names that the stages use themselves."""
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame(
        [(None, PROSE, None, None, None), (None, PROSE, None, None, None), (-1, None, "xx", "odd", 0), (-2, "", "xx", "odd", 0)],
        table.schema)
    extra = {c: F.lit("own") for c in ("score", "kept", "row", "key", "mean", "mixed_source", "component_id")}
    return table.unionByName(odd).unionByName(table.limit(5)).withColumns(extra)


def test_stages_keep_columns_and_choose_among_their_input(spark, small_dir, docs):
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, before, small_dir), "stage")
        assert after.columns == docs.columns
        assert 0 < after.count()
        assert after.select("doc_id", "text", "score").distinct().exceptAll(before.select("doc_id", "text", "score").distinct()).isEmpty()
        if name == "near-duplicates":
            assert after.count() == simhash.near_duplicates(before.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")) \
                .select("component_id").distinct().count()
            assert after.where(F.col("text") == PROSE).count() == 1
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, small_dir)
    assert packed.where("start = 0").count() == before.count()


def test_stages_pass_on_an_empty_table(spark, small_dir, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).isEmpty()


def test_bad_texts_that_pass_the_rules_go(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").join(labels, "doc_id")
    # Ids made up for the test, so that no label belongs to them.
    new = known.withColumn("doc_id", -1 - F.col("doc_id"))
    passed = stored(corpus_pipeline.passing_rules(spark, new, mid_dir), "passed")
    kept = stored(corpus_pipeline.good_quality(spark, passed, mid_dir), "kept")
    before, after = ({r.quality: r["count"] for r in t.groupBy("quality").count().collect()} for t in (passed, kept))
    assert before[0] > 20
    assert after.get(0, 0) < 0.1 * before[0] and after[1] > 0.97 * before[1]
