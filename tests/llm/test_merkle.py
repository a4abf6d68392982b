from hypothesis import given
from hypothesis import strategies as st

from daypulse.llm.merkle import changes, compare_texts, fingerprint, likeness

texts = st.text("ab\n é", max_size=400)


@given(texts, texts)
def test_roots_are_equal_only_for_equal_texts(a, b):
    one, two = fingerprint(a), fingerprint(b)
    assert (one.root == two.root) == (a == b)
    assert 0 <= likeness(one, two) <= 1 and likeness(one, two) == likeness(two, one)
    assert likeness(one, one) == 1


def test_an_edit_is_located_in_its_branch():
    lines = [f"paragraph {i} says {i * 7919}" for i in range(200)]
    before = "\n".join(lines)
    lines[120] = "something else"
    (span,) = changes(fingerprint("\n".join(lines)), fingerprint(before))
    assert "\n".join(lines)[slice(*span)].strip() == "something else"
    inserted = "\n".join([*lines[:50], "a new paragraph", *lines[50:]])
    assert likeness(fingerprint(inserted), fingerprint("\n".join(lines))) > 0.99


def test_nulls_repeats_and_empty_table(spark):
    rows = [(1, "a", None), (1, "a", "a"), (None, None, "")]
    df = spark.createDataFrame(rows, "key long, text string, fingerprint string")
    got = compare_texts(df, "key", "text", {"old": "fingerprint"}).collect()
    assert [(r["key"], r["old"]["likeness"]) for r in got] == [(1, 0.0), (1, 1.0), (None, 1.0)]
    assert compare_texts(df.limit(0), "key", "text", {}).collect() == []
