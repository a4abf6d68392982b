from collections import Counter

import pytest

from daypulse.llm.mixing import cycle_parts, mix_documents, mix_sources, schedule


def test_every_source_stays_within_a_block_of_its_share():
    parts = cycle_parts({"a": 5, "b": 3, "c": 1.5, None: 0.01, "d": 0.49}, 1000)
    assert sum(parts.values()) == 1000 and min(parts.values()) >= 1
    given = Counter()
    for source, _, _, slot in schedule(parts):
        given[source] += 1
        for s, q in parts.items():
            assert abs(given[s] - q * (slot + 1) / 1000) < 1


@pytest.mark.parametrize("small", [7, 700])
def test_a_large_source_keeps_its_share_beside_many_small_ones(small):
    weights = {"large": 0.3} | {f"s{i}": 0.7 / small for i in range(small)}
    parts = cycle_parts(weights)
    assert sum(parts.values()) == 10_000
    assert all(abs(parts[s] - 10_000 * w) < 1 for s, w in weights.items())


def test_sources_too_small_for_a_part_get_one():
    parts = cycle_parts({"large": 1.0} | {f"s{i}": 1e-9 for i in range(50)}, 100)
    assert parts == {"large": 50} | {f"s{i}": 1 for i in range(50)}


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        cycle_parts({"a": 0.0})


def test_all_rows_are_kept_and_the_start_has_the_target_mix(spark):
    rows = [(i, "big" if i % 10 else "small", "x") for i in range(4000)] + [(1, None, None), (1, None, None), (None, "new", "y")]
    df = spark.createDataFrame(rows, "id long, source string, mix_slot string")
    mixed = mix_sources(df, "source", "id", {"big": 1.0, "small": 1.0}, block_rows=8).orderBy("mix_slot", "mix_place").collect()
    assert Counter((r["id"], r["source"]) for r in mixed) == Counter((i, s) for i, s, _ in rows)
    start = Counter(r["source"] for r in mixed[:600])
    assert abs(start["big"] - start["small"]) <= 16


def test_thousands_of_sources_keep_their_weights(spark, tmp_path):
    rows = [(i, f"site{i % 3000}") for i in range(18000)] + [(i, "big") for i in range(18000, 218000)]
    spark.createDataFrame(rows, "doc_id long, source string").write.parquet(str(tmp_path / "documents.parquet"))
    mixed = mix_documents(spark, str(tmp_path)).orderBy("mix_slot", "mix_place").select("source").collect()
    assert len(mixed) == len(rows)
    start = Counter(r["source"] for r in mixed[:6000])
    # Square roots: 447 for the big source and 2.45 for each of the 3,000 others.
    assert abs(start.pop("big") - 6000 * 447 / (447 + 3000 * 2.45)) < 64
    assert len(start) == 3000 and max(start.values()) <= 3


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, source string")
    assert mix_sources(df, "source", "id", {}).collect() == []
