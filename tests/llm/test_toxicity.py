"""The texts here are made up for the tests."""

import os

from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.llm.toxicity import features, score_documents, score_toxicity, without_toxic, words_of


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = score_documents(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    rows = scores.select("toxic", "predicted").collect()
    caught = [r["predicted"] for r in rows if r["toxic"]]
    false_alarms = [r["predicted"] for r in rows if not r["toxic"]]
    assert sum(caught) > 0.85 * len(caught) and sum(false_alarms) < 0.02 * len(false_alarms)


def test_disguised_words_are_read():
    assert words_of("You 1d10t, m0r*n! Route 66")[0] == ["you", "idiot", "morn", "route", "66"]
    assert words_of("an id1ot")[0][1] == "idiot"
    assert features(None, lambda w: 0.0) == features("", lambda w: 0.0)


def test_odd_rows_and_tables_without_both_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "hello", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    assert [r["score"] for r in score_toxicity(docs, labels).collect()] == [0.0] * 4
    assert score_toxicity(docs.limit(0), labels).collect() == []
    some = spark.createDataFrame([(i, "you idiot" if i % 2 else "hello there", "x") for i in range(60)], docs.schema)
    marked = some.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    # Rows are judged by their own text, even if ids are repeated or missing.
    odd = [(2, "you idiot", "x"), (None, "you idiot", "x"), (None, "hello there", "y"), (1, "hello there", "y")]
    both = some.union(spark.createDataFrame(odd, docs.schema))
    kept = without_toxic(both, marked.where("doc_id > 2")).collect()
    assert {r["text"] for r in kept} == {"hello there"} and len(kept) == 32
    clean = without_toxic(some, marked)
    assert clean.columns == docs.columns and {r["text"] for r in clean.collect()} == {"hello there"}
