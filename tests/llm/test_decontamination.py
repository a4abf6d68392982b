import random
import tracemalloc

import numpy as np

from daypulse.llm import decontamination
from daypulse.llm.decontamination import STEP_WORDS, _corpus_times, _sums, common_subsequence, contaminated, without_benchmark
from daypulse.llm.terms import Terms
from daypulse.llm.words import plain_word_hashes, word_hashes


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert common_subsequence(a, b) == row[-1]


def test_copies_and_paraphrases_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)
    common, rare = ["the", "of", "and", "to"], [f"word{i}" for i in range(5000)]

    def text(n):
        return [rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)]

    items = [text(rng.randint(15, 60)) for _ in range(30)]
    docs, truth = [], set()
    for i in range(300):
        words = text(rng.choice([20, 200, 1500]))
        if i % 10 == 0:
            k = rng.randrange(30)
            truth.add((i, k))
            copy = list(items[k])
            if i % 20 == 0:
                # A paraphrase: some frequent words are left out.
                copy = [w for j, w in enumerate(copy) if w not in common or j % 3]
            at = rng.randrange(len(words))
            words[at:at] = copy
        docs.append((i, " ".join(words).upper() if i % 3 else ", ".join(words), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1001, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "..."), (None, "")]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert found == truth
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 303 - len({i for i, _ in truth})


def test_the_latent_space_is_fitted_on_every_passage(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(2500)]
    terms = Terms(plain_word_hashes([" ".join(words[:20])])[0])
    idf = np.linspace(0.5, 2, len(terms)).astype(np.float32)
    basis = np.random.default_rng(4).standard_normal((len(terms), 6)).astype(np.float32)
    passages = []
    for text in texts:
        for i in range(0, len(text.split()), STEP_WORDS):
            found = terms.find(plain_word_hashes([" ".join(text.split()[i : i + STEP_WORDS])])[0])[1]
            passages.append(np.bincount(found, minlength=len(terms)) * idf)
    a = np.array(passages, float)
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(5)
    assert np.allclose(_corpus_times(docs, terms, idf, basis), a.T @ (a @ basis), rtol=1e-3, atol=1e-3 * len(a))


def test_runs_of_any_length_are_summed():
    rng = np.random.default_rng(5)
    vectors, rows = rng.integers(0, 9, (50, 4)).astype(np.float32), rng.integers(0, 50, 400)
    for begins in ([0], [0, 1, 2, 5, 300, 399], sorted({0, *rng.integers(0, 400, 90).tolist()})):
        assert np.array_equal(_sums(vectors, rows, np.array(begins)), np.add.reduceat(vectors[rows], begins, axis=0))


def test_rows_are_judged_by_their_own_text(spark):
    item = "what is the tallest lighthouse on the northern coast"
    rows = [(1, f"asked {item} again"), (1, "a clean text"), (None, f"asked {item} again"), (None, "another clean text"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {tuple(r) for r in without_benchmark(docs, benchmark).collect()} == {rows[1], rows[3], rows[4]}


def test_documents_are_cleaned_with_a_space_fitted_on_all_of_them(spark, monkeypatch):
    fitted = []

    def counted(docs, *others):
        fitted.append(docs.count())
        return _corpus_times(docs, *others)

    monkeypatch.setattr(decontamination, "_corpus_times", counted)
    docs = spark.range(1500).selectExpr("id as doc_id", "concat('some words on lighthouse ', id) as text")
    benchmark = spark.createDataFrame([(5, "what is the tallest lighthouse on the northern coast")], "item_id long, text string")
    assert without_benchmark(docs, benchmark).count() == 1500
    assert set(fitted) == {1500}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    assert contaminated(docs, none).collect() == []
    assert contaminated(docs.limit(0), some).collect() == []
    assert len(contaminated(docs, some).collect()) == 1


def test_words_of_any_length_have_the_same_hash_in_both_ways():
    text = " ".join(("Aé漢x" * 40)[:n] for n in range(1, 120))
    words, counts = plain_word_hashes(["", text, None, f"{text}."])
    assert counts.tolist() == [0, 119, 0, 119]
    assert np.array_equal(words, np.tile(word_hashes(text, lower=True), 2))


def test_hashing_makes_no_numbers_for_each_character():
    text = "several plain words of the usual length " * 5000
    plain_word_hashes([text])
    tracemalloc.start()
    plain_word_hashes([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * len(text)
