import random

from daypulse.llm import graphs, neardup
from daypulse.llm.graphs import connected
from daypulse.llm.neardup import near_duplicates, without_near_duplicates


def brute_force(texts, percent):
    """Components by comparing the real shingles of all pairs."""
    sets = {}
    for i, t in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(400)]
    texts = {0: "", 1: None, 2: "  \n ", 3: "one two", 4: "One  TWO", 5: "two one", 6: "é", 7: "É"}
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 8)):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(words)
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string, id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df, percent=85).collect()}
    assert got == brute_force(texts, 85)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {root for _, root in brute_force(texts, 80).values()}


def test_copies_amid_many_texts_with_the_same_boilerplate(spark):
    # Made-up texts: all share 100 of 142 shingles, and each even one shares 114 of 128 with the next.
    boilerplate = " ".join(f"b{i}" for i in range(104))
    rows = []
    for i in range(6000):
        tail = [f"t{i // 2 if k < 14 and i < 600 else i + 6000}x{k}" for k in range(21)]
        rows.append((i, f"{boilerplate} {' '.join(tail)}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, percent=85).collect()}
    assert got == {i: i - i % 2 if i < 600 else i for i in range(6000)}


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_duplicates(df).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True), (None, None, True)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_one_copy_stays_whatever_the_ids(spark):
    rows = [(None, "a b c", "x"), (None, "a b c", "x"), (3, "a b c", "x"), (3, "a b c", "y"), (4, "a b c", "x")]
    rows += [(None, "d e f", "x")] * 3 + [(5, "g h i", "x")] * 2 + [(5, "j k l", "x"), (6, None, "x"), (None, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted(((r["doc_id"], r["text"]) for r in without_near_duplicates(df).collect()), key=str)
    assert got == sorted([(3, "a b c"), (None, "d e f"), (5, "g h i"), (5, "j k l"), (6, None), (None, "")], key=str)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_links_that_tasks_hold_apart_are_folded_together(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 4), (None, 5)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 160)]


def test_a_small_graph_is_joined_up_in_its_tasks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_towards_smallest", None)
    links = [(i, i + 1) for i in range(-5, 300)] + [(1000 - i, 999 - i) for i in range(300)] + [(0, 2), (2, 0)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: -5 if i < 400 else 700 for i in [*range(-5, 301), *range(700, 1001)]}


def test_finished_stars_are_not_folded_again(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_towards_smallest", None)
    links = spark.createDataFrame([(1, 5), (6, 1), (1, 7), (2, 8), (2, 8)], "a long, b long")
    assert sorted(map(tuple, connected(links).collect())) == [(1, 1), (2, 2), (5, 1), (6, 1), (7, 1), (8, 2)]


def test_rows_are_told_apart_once_and_not_in_every_search(spark, monkeypatch):
    plans = []

    def watched(df, key):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return near_duplicates(df, key)

    monkeypatch.setattr(neardup, "near_duplicates", watched)
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "d")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in without_near_duplicates(df).collect()) == [1, 3]
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
