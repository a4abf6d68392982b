"""The conversations here are made up for the tests."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypulse.llm.chat import chat_digests, format_chat, learned_text, parse_chat

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def read_back(spark, turns):
    df = spark.createDataFrame([(*t, "extra") for t in turns], SCHEMA)
    rows = format_chat(df).select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("t"), learned_text(F.col("segments")).alias("l"))
    return {r["conv_id"]: (r["formatted"], [tuple(t) for t in r["t"]], r["l"]) for r in rows.collect()}


def test_template_merges_adjacent_turns_of_a_role(spark):
    got = read_back(spark, [(1, 2, "assistant", "B"), (1, 1, "assistant", "A"), (1, 0, "user", "Q")])
    assert got[1] == (
        "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_next|>B<|im_end|>\n",
        [("user", "Q"), ("assistant", "A"), ("assistant", "B")],
        "AB",
    )


def test_nulls_repeats_and_empty_table(spark):
    got = read_back(spark, [(1, None, None, None), (1, 1, "user", "x"), (1, 1, "user", "x"), (None, 0, "assistant", "y")])
    assert got[1][1] == [("", ""), ("user", "x"), ("user", "x")]
    assert got[None][2] == "y"
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []


pieces = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "n", "<|im_end|>", "<|im_start|>", "<|im_next|>", "assistant", "$1", "é"]), max_size=8
).map("".join)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(pieces | st.just("assistant"), pieces), min_size=1, max_size=6), min_size=1, max_size=20))
def test_any_text_survives_the_round_trip(spark, conversations):
    got = read_back(spark, [(i, j, *t) for i, c in enumerate(conversations) for j, t in enumerate(c)])
    for i, turns in enumerate(conversations):
        assert got[i][1] == turns
        assert got[i][2] == "".join(text for role, text in turns if role == "assistant")
