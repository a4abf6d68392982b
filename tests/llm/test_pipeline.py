import os
from collections import Counter

import pytest

import corpus_pipeline
from daypulse.llm.rows import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_stage_passes_on_whole_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    kept = result.drop("shard", "slot")
    assert kept.exceptAll(docs).isEmpty()
    assert 0.6 * docs.count() < kept.count() < docs.count()


def test_every_shard_is_read_in_the_target_mix(spark):
    rows = [(i, "small" if i % 10 == 0 else "big") for i in range(16000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    for _, stage in corpus_pipeline.STAGES[-2:]:
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "source", "shard", "slot"]
    dealt = docs.collect()
    assert sorted((r["shard"], r["slot"]) for r in dealt) == [(i, k) for i in range(16) for k in range(1000)]
    # By the square roots of their sizes, the small source has a quarter of the rows until it runs out.
    start = Counter(r["shard"] for r in dealt if r["slot"] < 300 and r["source"] == "small")
    assert all(45 < start[i] < 105 for i in range(16))


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()
