import os
from collections import Counter

import pytest

from daypulse.llm import alignment
from daypulse.llm.alignment import Aligner, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    """Tokens of both libraries, walked along together byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte = Tokenizer.from_file(FILES[0])
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = {c: b for b, c in zip(range(33, 127), map(chr, range(33, 127)))}
    letters |= {chr(b): b for b in [*range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    groups = {}
    for key, text in texts.items():
        groups[key] = []
        if not text:
            continue
        a, b = byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)
        a_bytes = [bytes(letters[c] for c in byte.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        left, right, at = [], [], [0, 0]
        while a or b:
            side = 0 if at[0] <= at[1] else 1
            (left, right)[side].append((a, b)[side].pop(0))
            at[side] += len((a_bytes, b_bytes)[side].pop(0))
            if at[0] == at[1]:
                groups[key].append((left, right))
                left, right = [], []
    counts = Counter((g[0][-1], g[1][-1]) for gs in groups.values() for g in gs)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = {}
    for key, gs in groups.items():
        links = [(g[0][-1], g[1][-1]) for g in gs]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in gs)
        sizes = (sum(len(x) for x, _ in gs), sum(len(y) for _, y in gs), len(gs))
        rows[key] = (*sizes, text, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    return rows


@pytest.mark.parametrize("counted_pairs", [alignment.COUNTED_PAIRS, 40])
def test_equals_tokens_walked_by_hand(spark, monkeypatch, counted_pairs):
    monkeypatch.setattr(alignment, "COUNTED_PAIRS", counted_pairs)
    texts = {
        0: "The shop's café opened at 09:30, didn't it?", 1: "the the the shop shop", 2: "", 3: None, 4: " two  spaces \n\n and\ttabs ",
        5: "日本語のテキスト ①", 6: "a▁b is not spelled by pieces", 7: "<s> <|endoftext|> </s><0x41>", 8: "\n", 9: "é  x\x00y",
        10: "word " * 30_000, 11: "a" * 20_000, 12: "The shop's café opened at 09:30, didn't it?", 13: " ",
    }
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, block int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(df, *FILES).collect()}
    columns = ("n_a", "n_b", "n_groups", "groups", "n_best", "count_sum")
    assert align_tokens(df, *FILES).columns == ["doc_id", *columns]
    assert got == by_hand(texts)
    assert got[6][0] == 0 and got[0][0] > 0


def test_null_and_repeated_keys_and_empty_table(spark):
    df = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    rows = align_tokens(df, *FILES).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"]
    assert {r["count_sum"] for r in rows} == {6}
    assert align_tokens(df.limit(0), *FILES).collect() == []


def test_merges_out_of_order_are_refused(tmp_path):
    path = tmp_path / "made-up.json"
    path.write_text('{"added_tokens": [], "model": {"vocab": {"a": 0, "ab": 2, "aa": 1}, "merges": ["a b", "a a"]}}')
    with pytest.raises(ValueError, match="merges"):
        Aligner(str(path), FILES[1])


def test_texts_are_aligned_together_as_alone():
    # Made up for the test: pieces cannot spell the sign that they write for a space.
    texts = ["one two", None, "a▁b c", "", "three, four ①", "two  one", "x"]
    aligner = Aligner(*FILES)
    together = [tuple(map(str, row[:3])) + (row[3].tolist(),) for row in zip(*aligner.align(texts))]
    alone = [[x[0] for x in aligner.align([text])] for text in texts]
    assert together == [tuple(map(str, row[:3])) + (row[3].tolist(),) for row in alone]
    assert [row[0] == "0" for row in together] == [False, True, True, True, False, False, False]
    words = aligner.sides[1].words
    assert words[" a▁b"] is None and words[" c"] and words[" four"]
