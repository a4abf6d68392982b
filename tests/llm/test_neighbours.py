import numpy as np
from pyspark.sql import functions as F

from daypulse.llm import neighbours
from daypulse.llm.neighbours import Shelves, nearest_vectors

KIND = "vec_id long, embedding array<double>, score string, rank int"


def brute_force(rows, queries, k=5):
    """Cosines of each query with all other rows, ties to the smaller id."""
    found = {}
    for q in queries:
        scores = []
        for i, v in rows.items():
            if i != q:
                a, b = np.array(rows[q], float), np.array(v, float)
                scores.append((-round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 12), i))
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def collected(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_equals_brute_force_on_small_tables_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = {i: rng.normal(size=8).tolist() for i in range(100, 140)}
    rows |= {i: [1.0, 2.0, *[0.0] * 6] for i in range(30)} | {200: [2.0, 4.0, *[0.0] * 6]}
    odd = {300: None, 301: [0.0] * 8, 302: [1.0] * 7 + [None], 303: [1.0] * 7 + [float("nan")], 304: [1.0] * 7 + [float("inf")]}
    odd |= {305: [], 306: [1.0, 2.0], None: [1.0] * 8}
    table = [(i, v, "x", 0) for i, v in (rows | odd).items()] + [(100, rows[100], "y", 1)]
    df = spark.createDataFrame(table, KIND)
    queries = [0, 10, 100, 110, 120, 130, 200]
    found = collected(nearest_vectors(df, df.where(F.col("vec_id").isin([*queries, 300, 301, 303])), recall=1.0))
    assert found == brute_force(rows, queries)


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert collected(nearest_vectors(df, df)) == {1: [(2, round(0.5**0.5, 12))], 2: [(1, round(0.5**0.5, 12))]}
    assert nearest_vectors(df.limit(0), df).collect() == []
    assert nearest_vectors(df, df.limit(0)).collect() == []
    alone = df.where("vec_id = 1")
    assert nearest_vectors(alone, alone).collect() == []


def test_recall_with_many_leaves_and_split_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_VECTORS", 250)
    monkeypatch.setattr(neighbours, "MOST_QUERIES", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    rows = {i: (centres[i % 40] + 0.7 * rng.normal(size=16)).tolist() for i in range(6000)}
    df = spark.createDataFrame([(i, v) for i, v in rows.items()], "vec_id long, embedding array<double>")
    found = collected(nearest_vectors(df, df.where("vec_id % 60 = 0")))
    true = brute_force(rows, range(0, 6000, 60))
    right = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert len(found) == 100 and all(len(x) == 5 for x in found.values())
    assert right >= 0.9 * 500


def test_a_query_is_sent_to_each_shelf_once(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_VECTORS", 10)
    # 300 leaves of 20 vectors, and a crowded one that takes several shelves.
    shelves = Shelves(301, {leaf: 20 for leaf in range(300)} | {300: 1000})
    held = {leaf: {int(shelves.of_vectors(np.array([leaf]), np.array([h]))[0]) for h in range(-50, 50)} for leaf in range(301)}
    assert len(held[300]) > 5 and len(set().union(*held.values())) <= 80
    visits = [list(range(0, 301, 2)), [7], [300, 1]]
    query, shelf, leaves = shelves.of_visits(visits)
    met = list(zip(query.tolist(), shelf.tolist()))
    assert len(met) == len(set(met))
    there = {(q, s, leaf) for (q, s), found in zip(met, leaves.to_pylist()) for leaf in found}
    assert there == {(q, s, leaf) for q, visited in enumerate(visits) for leaf in visited for s in held[leaf]}
