"""Finding licences in documents with a positional index of rare words.

Every template, a short phrase, the name of a licence with its version, or the
notice of a licence, is indexed by its words and their positions. Of a document
only the rarest licence words are looked up, rarity being counted over the whole
corpus. Each proposes the starts of the templates that hold it, and where those
of several words fall together, the whole template is compared. Phrases and
names must match in full. A notice may differ in places, but must hold its key
phrases and most of its weight in rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.llm.terms import Terms
from daypulse.llm.words import in_slices, plain_word_hashes

# Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names of licences that come in versions, and the versions as they are written.
VERSIONED = {
    "gnu general public license": ("gpl", ("2", "3")),
    "gnu gpl": ("gpl", ("2", "3")),
    "gnu lesser general public license": ("lgpl", ("2.1", "3")),
    "gnu lgpl": ("lgpl", ("2.1", "3")),
    "gnu affero general public license": ("agpl", ("3",)),
    "gnu agpl": ("agpl", ("3",)),
    "mozilla public license": ("mpl", ("1.1", "2")),
    "eclipse public license": ("epl", ("1", "2")),
}
# Names without a version, and their labels.
NAMES = {
    "the bsd 2 clause license": "bsd-2",
    "the bsd 3 clause license": "bsd-3",
    "the isc license": "isc",
    "the boost software license": "bsl-1",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
}
# Common licence notices: label, notice, key phrases within it.
NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ("permission is hereby granted free of charge",),
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        ("apache license version 2 0",),
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    (
        "bsd-3",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        ("neither the name of", "endorse or promote products"),
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify and or distribute this software",),
    ),
    (
        "gpl-2",
        "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        ("gnu general public license", "version 2"),
    ),
    (
        "gpl-3",
        "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        ("gnu general public license", "version 3"),
    ),
    (
        "lgpl-2.1",
        "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license",
        ("gnu lesser general public license", "version 2 1"),
    ),
    (
        "lgpl-3",
        "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license",
        ("gnu lesser general public license", "version 3"),
    ),
    (
        "agpl-3",
        "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license",
        ("gnu affero general public license", "version 3"),
    ),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
NOTICE_SHARE = 0.7


def full_names() -> list[tuple[str, str]]:
    """``(label, words)`` of every licence name, with its versions in the usual spellings."""
    names = [(label, name) for name, label in NAMES.items()]
    for name, (family, versions) in VERSIONED.items():
        for version in versions:
            written = version.replace(".", " ")
            names += [(f"{family}-{version}", f"{name} {before}{written}") for before in ("", "v", "v ", "version ")]
    return names


@dataclass
class Template:
    label: str
    words: np.ndarray
    phrase: bool
    # Places that must match, the weight of each place, and the least weight that must match.
    key: np.ndarray
    weights: np.ndarray
    share: float


@dataclass
class Index:
    """Postings ``(template, position, weight)`` of the rare terms, in the order of the terms."""

    templates: list[Template]
    first: np.ndarray
    count: np.ndarray
    template: np.ndarray
    position: np.ndarray
    weight: np.ndarray
    # Least weight in rare terms at which a template can still match.
    needed: np.ndarray

    def starts(self, places: np.ndarray, numbers: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """``(template, start)`` where enough of the rare terms found stand at their relative positions."""
        count = self.count[numbers]
        posting = np.repeat(self.first[numbers] - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.repeat(places, count) - self.position[posting]
        inside = start >= 0
        posting, start = posting[inside], start[inside]
        met, which = np.unique(self.template[posting] * (n_words + 1) + start, return_inverse=True)
        weight = np.bincount(which, self.weight[posting], minlength=len(met))
        template, start = np.divmod(met, n_words + 1)
        enough = weight >= self.needed[template] - 1e-9
        return template[enough], start[enough]


def index_templates(terms: Terms, idf: np.ndarray) -> Index:
    """The postings of all terms that are at least as rare as the rarest key word of every template."""
    texts = [(label, phrase, (phrase,), True, 1.0) for phrase, label in PHRASES.items()]
    texts += [(label, name, (name,), False, 1.0) for label, name in full_names()]
    texts += [(label, notice, keys, False, NOTICE_SHARE) for label, notice, keys in NOTICES]
    templates, numbers = [], []
    for label, text, keys, phrase, share in texts:
        words, found = plain_word_hashes([text])[0], text.split()
        key = []
        for inside in (k.split() for k in keys):
            start = next(i for i in range(len(found)) if found[i : i + len(inside)] == inside)
            key += range(start, start + len(inside))
        numbers.append(terms.find(words)[1])
        weights = idf[numbers[-1]] / idf[numbers[-1]].sum()
        templates.append(Template(label, words, phrase, np.array(key), weights, share))
    # Each match then holds a rare term, since key phrases must match in full.
    rare = idf >= min(idf[n[t.key]].max() for t, n in zip(templates, numbers))
    term, position = np.concatenate(numbers), np.concatenate([np.arange(len(n)) for n in numbers])
    template, weight = np.repeat(np.arange(len(templates)), [len(n) for n in numbers]), np.concatenate([t.weights for t in templates])
    needed = np.array([t.share for t in templates]) - np.bincount(template, weight * ~rare[term], minlength=len(templates))
    order = np.argsort(term, kind="stable")
    order = order[rare[term[order]]]
    count = np.bincount(term[order], minlength=len(terms))
    return Index(templates, np.cumsum(count) - count, count, template[order], position[order], weight[order], needed)


def _scan(terms: Terms, index: Index):
    def matches(texts: list[str | None]) -> Iterator[tuple[int, list[dict]]]:
        words, counts = plain_word_hashes(texts)
        found: list[list[dict]] = [[] for _ in texts]
        ends = np.cumsum(counts)
        proposed, places = index.starts(*terms.find(words), len(words))
        for number in np.unique(proposed):
            template, starts = index.templates[number], places[proposed == number]
            length = len(template.words)
            text = np.searchsorted(ends, starts, side="right")
            inside = starts + length <= ends[text]
            starts, text = starts[inside], text[inside]
            same = words[starts[:, None] + np.arange(length)] == template.words
            share = same @ template.weights
            right = same[:, template.key].all(axis=1) & (share >= template.share - 1e-9)
            for start, t, s in zip(starts[right].tolist(), text[right].tolist(), share[right].tolist()):
                first = start - int(ends[t] - counts[t])
                found[t].append({"label": template.label, "phrase": template.phrase, "first_word": first, "share": min(s, 1.0)})
        return zip(counts.tolist(), found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("share", pa.float64())])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [row for a, b in in_slices(texts) for row in matches(texts[a:b])]
            n_words, found = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_words, found], names=["doc_id", "n_words", "matches"])

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, matches)`` for every row of ``docs(doc_id, text)``.

    A match has the label of a licence, whether it is one of ``PHRASES``, its
    first word in the text and the share of the template found there. Words are
    runs of letters and digits, lower-cased in A to Z. NULL and empty texts have
    no words and no matches; repeated rows are scanned each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = plain_word_hashes([*PHRASES, *(name for _, name in full_names()), *(notice for _, notice, _ in NOTICES)])[0]
    terms = Terms(words)
    frequency, documents = terms.document_frequency(texts)
    idf = np.log((2 + documents) / (1 + frequency))
    kind = "doc_id long, n_words long, matches array<struct<label: string, phrase: boolean, first_word: long, share: double>>"
    return texts.mapInArrow(_scan(terms, index_templates(terms, idf)), kind)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    scanned = scanned.withColumn("phrases", phrases)

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["first_word"]).alias("first_word"),
        F.array_max(F.col("phrases")["first_word"]).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"),
    )
