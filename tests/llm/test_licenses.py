"""The texts here are made up for the tests."""

import random
import re

from daypulse.llm.licenses import NOTICES, PHRASES, full_names, scan_licenses


def scan(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    return {r["doc_id"]: r for r in scan_licenses(df).collect()}


def test_phrases_are_found_wherever_their_words_are_consecutive(spark):
    got = scan(spark, ["It is Under the MIT-License; under the\nmit license!", "under the mit", "license", None, "", "xcc by nc cc by nc"])
    assert [(m["label"], m["first_word"], m["phrase"]) for m in got[0]["matches"]] == [("mit", 2, True), ("mit", 6, True)]
    assert [got[i]["n_words"] for i in range(6)] == [10, 3, 1, 0, 0, 6]
    assert not any(got[i]["matches"] for i in range(1, 5))
    assert [m["first_word"] for m in got[5]["matches"]] == [3]


def test_every_template_is_found_and_notices_may_differ_in_places(spark):
    notices = [n for _, n, _ in NOTICES]
    changed = notices[0].replace("person", "body").replace("copy", "version")
    broken = notices[0].replace("granted", "given")
    got = scan(spark, [*PHRASES, *notices, changed, broken])
    for i, label in enumerate([*PHRASES.values(), *(label for label, _, _ in NOTICES), "mit"]):
        assert label in {m["label"] for m in got[i]["matches"]}
    assert got[len(got) - 2]["matches"][0]["share"] < 1 and not got[len(got) - 1]["matches"]


def test_versions_are_told_apart(spark):
    gnu = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = ["This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License v2.1"]
    texts += [gnu.format(2), gnu.format(3), gnu.format(4), "GNU General Public License", "Mozilla Public License 2.0"]
    got = scan(spark, texts)
    labels = [sorted({m["label"] for m in got[i]["matches"]}) for i in range(len(texts))]
    assert labels == [["gpl-3"], ["lgpl-2.1"], ["gpl-2"], ["gpl-3"], [], [], ["mpl-2"]]


def test_phrases_and_names_equal_a_plain_scan(spark):
    rng = random.Random(5)
    full = [*((label, phrase) for phrase, label in PHRASES.items()), *full_names()]
    pieces = [text for _, text in full] + ["license", "version 2", "gnu", "mit", "the", "under the", "é", "cc by", "wörter"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(150)]
    texts.append("under the mit " * 40_000 + "license")
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())) + " "
        expected = {(label, words.count(" ", 0, m.start())) for label, t in full for m in re.finditer(f"(?= {t} )", words)}
        whole = {(m["label"], m["first_word"]) for m in got[i]["matches"] if m["share"] > 0.999}
        assert whole == expected


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
