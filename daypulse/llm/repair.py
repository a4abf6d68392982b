"""Repairing the structure of conversations at the least cost.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted, or inserted
empty; blank and repeated ones must be deleted. The cheapest edits are found by
dynamic programming over the roles that may come next.

Equal turns in a row, as far as role and fault tell, are collapsed into one run
with a length. What a single turn can do is a min-plus matrix over the states,
and its powers of two are cached, so a run of any length is crossed in a few
steps. Going backwards over the runs gives the cost from each point on; going
forwards, each run is unrolled into its edits, by halves that are remembered.

Each conversation is first reduced to one short row per turn without its text.
Only the turns that are left over are then shuffled with their texts, and they
pass through their task in order, without being held there together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.sources.workspace import fresh_path

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT_PAIR_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Pairs of roles that may follow each other.
LEGAL = {"su", "ua", "au"}
# Cost from the end of the turns on: a pair must be completed with inserted turns.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

# Turns that must go, whatever their role.
LOST = "-"


def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state, in ASCII order: ``(edit, cost, next state)``.

    ``symbol`` is the first letter of the role, in upper case if the turn is truncated, or ``LOST``.
    """
    found = [("D", DELETE_COST, state)]
    if symbol != LOST:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        role = ROLE_STATES.get(symbol.lower())
        if role == NEXT_PAIR_ROLE[state] or (role == SYSTEM and state == START):
            found.append(("K", KEEP_COST + extra, role))
        found.append(("R", REROLE_COST + extra, NEXT_PAIR_ROLE[state]))
    return found


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> tuple[tuple[float, ...], ...]:
    """Least costs between states over ``2 ** exponent`` equal turns, with insertions before each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    costs = [[float("inf")] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        for _ in STATES:
            for _, cost, after in edits(symbol, state):
                costs[start][after] = min(costs[start][after], inserted + cost)
            state, inserted = NEXT_PAIR_ROLE[state], inserted + INSERT_COST
    return tuple(map(tuple, costs))


def _before(symbol: str, exponent: int, costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs from before a block of turns on, given those from after it on."""
    return tuple(min(row[j] + costs[j] for j in STATES) for row in power(symbol, exponent))


@lru_cache(maxsize=1 << 14)
def _unrolled(symbol: str, exponent: int, state: int, costs: tuple[float, ...]) -> tuple[str, int]:
    """The cheapest edits of a block of equal turns, ties to the least in ASCII, and the state after it."""
    if exponent:
        first, state = _unrolled(symbol, exponent - 1, state, _relative(_before(symbol, exponent - 1, costs)))
        second, state = _unrolled(symbol, exponent - 1, state, costs)
        return first + second, state
    written = ""
    while True:
        least = _before(symbol, 0, costs)[state]
        choices = [(edit, after) for edit, cost, after in edits(symbol, state) if cost + costs[after] == least]
        if choices and choices[0][0] == "D":
            return written + "D", choices[0][1]
        if INSERT_COST + _before(symbol, 0, costs)[NEXT_PAIR_ROLE[state]] == least:
            written, state = written + "I", NEXT_PAIR_ROLE[state]
            continue
        return written + choices[0][0], choices[0][1]


def _relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs less their minimum, which decide the same edits and are seen more often."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits that repair the runs ``(symbol, length)``: one of D, K, R for each turn, and I for each new one."""
    blocks = [(symbol, e) for symbol, n in runs for e in range(n.bit_length()) if n >> e & 1]
    costs, after = AT_END, []
    for block in reversed(blocks):
        after.append(costs)
        costs = _before(*block, costs)
    state, written = START, []
    for block in blocks:
        text, state = _unrolled(*block, state, _relative(after.pop()))
        written.append(text)
    return int(costs[START]), "".join(written) + "I" * (AT_END[state] // INSERT_COST)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("hash_a"), F.col("hash_b")]


def turn_symbols(turns: DataFrame) -> DataFrame:
    """One row per distinct turn, without its text: its copies, its first fault and whether it is the first of its kind.

    ``turns`` has ``conv, turn, role, text, hash_a, hash_b``. Copies are counted
    before the shuffle, so that a turn repeated without end stays one row.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    same = ["conv", "turn", "role", "hash_a", "hash_b"]
    distinct = turns.select(*same, fault.alias("fault")).groupBy(*same, "fault").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first")
    kind = ["role", "hash_a", "hash_b"]
    firsts = distinct.groupBy(F.col("conv").alias("of"), *kind).agg(first).alias("firsts")
    joined = distinct.alias("turns").join(firsts, [F.col("conv").eqNullSafe(F.col("of")), *[F.col(f"turns.{c}") == F.col(f"firsts.{c}") for c in kind]])
    return joined.select("turns.*", F.col("turn").eqNullSafe(F.col("first.turn")).alias("is_first"))


_REPORT = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Conversation:
    """The turns of one conversation so far, as runs and counts."""

    def __init__(self, conv: int | None):
        self.conv, self.runs, self.faults = conv, [], {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.role, self.days, self.low, self.high = 0, None, 0, None, None

    def add(self, turn: int | None, role: str, fault: str, copies: int, is_first: bool) -> None:
        if turn is not None:
            self.days += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        initial = role[:1]
        self.illegal += self.role is not None and self.role + initial not in LEGAL
        self.illegal += copies - 1
        self.role = initial
        if fault == "blank":
            parts = [("blank", copies)]
        elif is_first:
            parts = [(fault, 1), ("duplicate", copies - 1)]
        else:
            parts = [("duplicate", copies)]
        for name, n in parts:
            if name:
                self.faults[name] += n
            symbol = LOST if name in ("blank", "duplicate") else initial if initial in ROLE_STATES else "x"
            symbol = symbol.upper() if name == "truncated" else symbol
            if n and self.runs and self.runs[-1][0] == symbol:
                self.runs[-1] = symbol, self.runs[-1][1] + n
            elif n:
                self.runs.append((symbol, n))

    def report(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.days
        return self.conv, gaps, *self.faults.values(), self.illegal, *cheapest_edits(self.runs)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose turns come in order, one after the other."""
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    open_one, done = None, []
    for batch in batches:
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "fault", "copies", "is_first"))):
            if open_one is None or open_one.conv != conv:
                done += [open_one.report()] if open_one else []
                open_one = _Conversation(conv)
            open_one.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], _schema())
            done = []
    if open_one:
        yield pa.RecordBatch.from_pylist([dict(zip(names, open_one.report()))], _schema())


def _schema() -> pa.Schema:
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return pa.schema([("conv", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string())])


class _Editor:
    """Applies the edits of one conversation to its turns, given one after the other."""

    def __init__(self, conv: int | None, audit: str):
        self.conv, self.audit, self.place, self.state, self.position = conv, audit, 0, START, 0

    def inserted(self) -> Iterator[tuple]:
        """The new turns that come next."""
        while self.audit[self.place : self.place + 1] == "I":
            yield from self.edited(None, "", "")

    def edited(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The turn as the next edit leaves it, if it does."""
        edit = self.audit[self.place]
        self.place += 1
        if edit != "D":
            self.state = ROLE_STATES[role[0]] if edit == "K" else NEXT_PAIR_ROLE[self.state]
            yield self.conv, self.position, edit, turn, role if edit == "K" else ROLE_NAMES[self.state], text
            self.position += 1


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits that stand before each conversation's turns; yields the repaired turns in order."""
    kinds = {"conv": pa.int64(), "position": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
    editor = None
    for batch in batches:
        rows = []
        for conv, audit, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "turn", "role", "text"))):
            if audit is not None:
                editor = _Editor(conv, audit)
            else:
                rows += editor.edited(*turn)
            rows += editor.inserted()
        if rows:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())]
            yield pa.RecordBatch.from_arrays(columns, names=list(kinds))


def _prepared(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    filled = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = df.select(F.col(f"`{conv}`").cast("long").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"), *filled)
    return rows.select("*", F.xxhash64("text").alias("hash_a"), F.xxhash64(F.lit(1), "text").alias("hash_b"))


def structure_report(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    One row per ``conv``: ``gaps`` in the turn numbers; turns that are
    ``blank``, that are a ``duplicate`` of an earlier one in role and text, or
    ``truncated``, ending without ``.``, ``!`` or ``?``, each counted by its
    first fault; ``illegal`` neighbours by role; the ``cost`` and the ``audit``,
    which has K (keep), R (other role) or D (delete) for each turn, in order,
    and I for each empty turn inserted.

    Turns are ordered by number, NULL first, and then by role and a hash of the
    text. A NULL role or text counts as one space, and a NULL ``conv`` is a
    conversation of its own. Other columns are ignored.
    """
    symbols = turn_symbols(_prepared(df, conv, turn, role, text))
    ordered = symbols.repartition("conv").sortWithinPartitions("conv", *_order())
    return ordered.mapInArrow(_reports, _REPORT).withColumnRenamed("conv", conv)


def repaired_turns(
    df: DataFrame, report: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: ``conv, position, edit, turn, role, text``.

    ``report`` is the :func:`structure_report` of ``df``. Inserted turns have a
    NULL ``turn`` and an empty text; deleted ones are left out. The rows of a
    conversation lie together in one partition, in order.
    """
    nothing = {"turn": "long", "role": "string", "text": "string", "hash_a": "long", "hash_b": "long"}
    audits = report.select(F.col(conv).alias("conv"), "audit", *[F.lit(None).cast(k).alias(n) for n, k in nothing.items()])
    turns = _prepared(df, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    ordered = audits.unionByName(turns).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *_order())
    kind = "conv long, position long, edit string, turn long, role string, text string"
    return ordered.select("conv", "audit", "turn", "role", "text").mapInArrow(_edited, kind).withColumnRenamed("conv", conv)


def text_digests(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for rows laid out as by :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, state = [], None
        for batch in batches:
            lines = zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text")))
            for key, rows in groupby(lines, key=lambda r: r[0]):
                if state is None or state[0] != key:
                    found += [(state[0], state[1].hexdigest())] if state else []
                    state = key, sha256()
                    start = ""
                else:
                    start = "\n"
                state[1].update((start + "\n".join(f"{role}:{text}" for _, role, text in rows)).encode("utf-8", "surrogatepass"))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.string()))], names=["conv", "digest"])
                found = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([state[0]], pa.int64()), pa.array([state[1].hexdigest()])], names=["conv", "digest"])

    rows = turns.select(F.col(conv).alias("conv"), "role", "text")
    return rows.mapInArrow(digest, "conv long, digest string").withColumnRenamed("conv", conv)


def repair_summary(df: DataFrame) -> DataFrame:
    """The :func:`structure_report` of all conversations with ``repaired_sha256``, the digest of their repaired turns."""
    path = fresh_path(df.sparkSession, "structure-report")
    structure_report(df).write.parquet(path)
    report = df.sparkSession.read.parquet(path)
    digests = text_digests(repaired_turns(df, report)).select(F.col("conv_id").alias("of"), F.col("digest").alias("repaired_sha256"))
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    # Conversations that lost all their turns have no text.
    return joined.fillna({"repaired_sha256": sha256().hexdigest()})
