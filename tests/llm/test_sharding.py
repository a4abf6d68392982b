from collections import Counter, defaultdict

from daypulse.llm.sharding import shard_rows


def placed(spark, keys, shards=16):
    df = spark.createDataFrame([(k, f"row {i}", "old") for i, k in enumerate(keys)], "id long, other string, shard string")
    return shard_rows(df, "id", shards).collect()


def test_shards_are_even_and_slots_gapless(spark):
    rows = placed(spark, range(1003), 7)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(v) for v in slots.values()]
    assert sorted(slots) == list(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert {r["other"] for r in rows} == {f"row {i}" for i in range(1003)}


def test_hot_and_null_keys_are_spread(spark):
    rows = placed(spark, [5] * 60 + [None] * 30 + [1, 2, 3], 4)
    assert sorted(Counter(r["shard"] for r in rows).values()) == [23, 23, 23, 24]


def test_fewer_rows_than_shards_and_none(spark):
    assert len({r["shard"] for r in placed(spark, [1, 2, 3])}) == 3
    assert placed(spark, []) == []


def test_one_more_shard_moves_few_rows(spark):
    before = {r["id"]: r["shard"] for r in placed(spark, range(4000), 8)}
    after = {r["id"]: r["shard"] for r in placed(spark, range(4000), 9)}
    moved = sum(before[k] != after[k] for k in before)
    # A ninth of the rows must move; dealing them anew would move eight ninths.
    assert moved < 4000 * 0.35
