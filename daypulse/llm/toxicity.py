"""Scoring documents for toxicity with gradient-boosted trees.

A lexicon of telling words and word stems is learned from labelled documents,
starting from a few plain English insults. Each text becomes a short vector of
rates: lexicon hits, hits close to a second-person pronoun, capitals,
punctuation and disguised spellings. Gradient-boosted trees are fitted on one
part of the labelled documents, and isotonic regression on the rest turns
their output into the probability that a document is toxic.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.llm.rows import packed, read_table, unpacked

# Most labelled documents a model is fitted on.
SAMPLE_DOCUMENTS = 12_000
# With fewer, the trees and the calibration share all of them.
ENOUGH_DOCUMENTS = 200
# Most words and stems in the lexicon, the most frequent in toxic texts first.
LEXICON_TERMS = 20_000
TOXIC_FROM = 0.7

# Common English insults, which count as if seen in a few toxic documents.
INSULTS = (
    "clown", "disgusting", "dumb", "garbage", "idiot", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "ugly", "worthless",
)
INSULT_EVIDENCE = 5
# Second-person pronouns of English, French, German and Spanish.
YOU = frozenset("you your yours u ur tu te toi vous votre du dich dir dein deine ihr euch usted tú ti tus".split())
NEAR_WORDS = 5
STEM_LETTERS = (4, 5, 6)

# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_TOKEN = re.compile(r"[^\W_](?:[\w@$!*]*[^\W_])?")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")

Lexicon = Mapping[str, tuple[int, int]]


def terms_of(word: str) -> list[str]:
    """The word itself and its stems."""
    return [word, *(word[:k] + "*" for k in STEM_LETTERS if len(word) > k)]


def words_of(text: str) -> tuple[list[str], int]:
    """Lower-case words with disguises undone, and how many were disguised."""
    words, disguised = _TOKEN.findall(text.lower()), 0
    for i, word in enumerate(words):
        if not word.isalpha() and _DISGUISED.search(word):
            words[i] = word.translate(DISGUISES).replace("*", "")
            disguised += 1
    return words, disguised


def features(text: str | None, weigh: Callable[[str], float]) -> list[float]:
    """Dense features of a text; ``weigh`` gives a word's log odds of being toxic."""
    text = text or ""
    words, disguised = words_of(text)
    weights = {w: weigh(w) for w in set(words)}
    n = len(words) or 1
    hits = [(i, weights[w]) for i, w in enumerate(words) if weights[w] > 0]
    strong = [i for i, w in hits if w >= 3]
    you = [i for i, w in enumerate(words) if w in YOU] if strong else []
    aimed = sum(bisect_left(you, i - NEAR_WORDS) < bisect_right(you, i + NEAR_WORDS) for i in strong)
    top = sorted((w for w in weights.values() if w > 0), reverse=True)[:3] + [0.0] * 3
    return [
        float(sum(w for _, w in hits)) / n,
        len(strong) / n,
        float(len(strong)),
        float(len({words[i] for i in strong})),
        *top[:3],
        aimed / n,
        sum(map(str.isupper, text)) / (len(text) or 1),
        sum(map(text.count, "!?")) / (len(text) or 1),
        disguised / n,
    ]


def log_odds(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How much likelier a term is in toxic documents; 0 for terms seen in fewer than 3 of them."""
    if toxic < 3:
        return 0.0
    return math.log((toxic + 0.5) / (all_toxic + 1) / ((clean + 0.5) / (all_clean + 1)))


def weigher(lexicon: Lexicon, all_toxic: int, all_clean: int, own: int | None = None) -> Callable[[str], float]:
    """Weights of words by their best term. ``own`` is the label of the document to leave out of the counts."""

    def weigh(word: str) -> float:
        best = 0.0
        for term in terms_of(word):
            if counts := lexicon.get(term):
                toxic, clean = counts[0] - (own == 1), counts[1] - (own == 0)
                best = max(best, log_odds(toxic, clean, all_toxic, all_clean))
        return best

    return weigh


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({t for w in set(words_of(text or "")[0]) for t in terms_of(w)})
    terms = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in reversed(counts))]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> dict[str, tuple[int, int]]:
    """Documents with each telling term, as ``(toxic, clean)``."""
    counts = labelled.select("text", "label").mapInArrow(_term_counts, "term string, toxic long, clean long")
    sums = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = sums.where("toxic >= 3 and toxic > clean").orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS)
    lexicon = {r["term"]: (r["toxic"], r["clean"]) for r in telling.collect()}
    for word in INSULTS:
        toxic, clean = lexicon.get(word, (0, 0))
        lexicon[word] = toxic + INSULT_EVIDENCE, clean
    return lexicon


def with_features(df: DataFrame, lexicon: Lexicon, all_toxic: int, all_clean: int) -> DataFrame:
    """Replace ``text`` by ``features`` in rows that also have a possibly NULL ``label``."""
    kinds = df.drop("text").schema.add("features", T.ArrayType(T.DoubleType()))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = {own: weigher(lexicon, all_toxic, all_clean, own) for own in (None, 0, 1)}
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
            rows = pa.array([features(text, weigh[label]) for text, label in pairs], pa.list_(pa.float64()))
            yield batch.drop_columns(["text"]).append_column("features", rows)

    return df.mapInArrow(compute, kinds)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every document, as by :func:`scored_rows`."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return scored_rows(texts, labels).select(F.col("id").alias("doc_id"), "score")


def scored_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``text`` by ``score`` in every row, learned from ``labels(doc_id, toxic)`` by ``id``.

    At most ``SAMPLE_DOCUMENTS`` labelled documents are used, chosen by a hash
    of their id. NULL and empty texts get the score of a text without any hit;
    repeated documents get equal scores. Without labels of both kinds there is
    nothing to learn, and every score is the share of toxic labels, or 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("id"))
    known = known.agg(F.max("toxic").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    labelled = rows.select("id", "text").join(F.broadcast(chosen), "id").checkpoint()
    kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return rows.drop("text").withColumn("score", F.lit(float(bool(toxic))))

    lexicon = learn_lexicon(labelled)
    prepared = with_features(labelled, lexicon, toxic, clean).withColumn("vector", array_to_vector("features")).checkpoint()
    # A third of the labelled documents is kept for the calibration, if there are enough.
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(3)) == 0
    few = toxic + clean < ENOUGH_DOCUMENTS
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.2, seed=17)
    trees = trees.fit(prepared.where(~calibrates | F.lit(few)))
    raw: Column = vector_to_array("probability")[1]
    # Both ends are anchored, so that few documents suffice.
    held = trees.transform(prepared.where(calibrates | F.lit(few))).select(F.col("label").cast("double"), raw.alias("raw"))
    ends = rows.sparkSession.range(2).select(F.col("id").cast("double").alias("label"), F.col("id").cast("double").alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held.union(ends))

    kept = [c for c in rows.columns if c != "text"]
    plain = rows.withColumn("label", F.lit(None).cast("int"))
    scored = with_features(plain, lexicon, toxic, clean).select(*kept, array_to_vector("features").alias("vector"))
    scored = curve.transform(trees.transform(scored).select(*kept, raw.alias("raw")))
    # A hundredth of the uncalibrated output keeps the order within flat parts of the curve.
    score = 0.99 * F.col("prediction") + 0.01 * F.col("raw")
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from but kept for tests: a third of all ids."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    labels = read_table(spark, folder, "labels")
    scores = score_toxicity(read_table(spark, folder, "documents"), labels.where(~held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, each judged by its own text whatever its id."""
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    scored = scored_rows(rows, labels.where(~held_out(F.col("doc_id"))))
    return scored.where(F.col("score") < TOXIC_FROM).select(*unpacked("row", docs.columns))
