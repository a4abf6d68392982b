import random

from daypulse.llm.repeats import remove_repeats


def brute_force(rows):
    """Compare all windows of 50 words."""
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            if i is not None:
                key = tuple(words[k : k + 50])
                first[key] = min(first.get(key, i), i)
    result = []
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if i is not None and first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        result.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(result, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = [f"w{i}é" for i in range(300)]
    passages = [[rng.choice(word) for _ in range(rng.choice([30, 49, 50, 51, 80, 300]))] for _ in range(12)]
    rows = [(900, None), (901, ""), (902, "a " * 200), (903, "a " * 120), (None, "a " * 90), (3, " ".join(passages[5] * 2))]
    for i in range(120):
        words = [rng.choice(word) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 20)
            at = rng.randint(0, len(words))
            words[at:at] = passage[cut:]
        rows.append((i, "\n".join(words)))
    rows += rows[10:14]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = sorted((tuple(r) for r in remove_repeats(df).collect()), key=str)
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
