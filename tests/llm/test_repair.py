import random
import re
from hashlib import sha256

from daypulse.llm.repair import cheapest_edits, repair_summary, repaired_turns, structure_report

SPACE = " \t\n\v\f\r"
FORM = re.compile(r"(s?(ua)+)?\Z")


def by_hand(turns):
    """Faults and cheapest edits of turns ``(turn, role, text)``, by trying every edit at every place."""
    turns = [(t, r or " ", " " if x is None else x) for t, r, x in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[0] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    # Cheapest ways by the roles so far (only their end matters), as (cost, edits, repaired lines).
    ways = {"": (0, "", ())}

    def add(found, form, way):
        end = form[-1:] if FORM.match(form + "a" * form.endswith("u") + "ua" * form.endswith("s")) else None
        if end is not None and (end not in found or way < found[end]):
            found[end] = way

    def with_inserted(ways):
        for _ in range(3):
            for end, (cost, edits, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    form = {"a": "ua", "u": "u", "s": "s", "": ""}[end] + role[0]
                    add(ways, form, (cost + 5, edits + "I", (*lines, role + ":")))
        return ways

    for (_, role, text), fault in zip(turns, faults):
        found = {}
        for end, (cost, edits, lines) in with_inserted(ways).items():
            before = {"a": "ua", "u": "u", "s": "s", "": ""}[end]
            add(found, before, (cost + 2, edits + "D", lines))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                add(found, before + role[0], (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    add(found, before + other[0], (cost + extra + 1, edits + "R", (*lines, f"{other}:{text}")))
        ways = found
    cost, edits, lines = min(way for end, way in with_inserted(ways).items() if end in ("", "a"))
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def made_up(rng, n):
    """Invented turns with every kind of fault."""
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "user"]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "One. ", "Two.\t"]
    text = lambda i: rng.choice(texts) if rng.random() < 0.4 else f"Text {i}."
    return [(None if rng.random() < 0.05 else i + rng.choice((0, 0, 0, 3)), rng.choice(roles), text(i)) for i in range(n)]


def ordered(turns):
    numbers = sorted({t for t, _, _ in turns}, key=lambda t: (t is not None, t or 0))
    return [next(x for x in turns if x[0] == n) for n in numbers]


def test_equals_all_edits_tried_by_hand(spark):
    rng = random.Random(11)
    talks = {i: ordered(made_up(rng, rng.randint(1, 9))) for i in range(300)}
    talks |= {1000: [(i, "user", "Hello.") for i in range(50)], 1001: [(0, "system", "Be kind.")], 1002: [(5, "assistant", "x" * 200_000 + ".")]}
    rows = [(c, *turn, "x", 1) for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, cost int")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    got = {r["conv_id"]: tuple(r[n] for n in names) for r in repair_summary(df).collect()}
    assert got == {c: by_hand(turns) for c, turns in talks.items()}


def test_long_runs_cost_a_few_steps():
    runs = [("s", 1), ("-", 10**7), ("u", 1), ("A", 3), ("a", 1)]
    cost, edits = cheapest_edits(runs)
    assert cost == 2 * (10**7 + 3) and edits == "K" + "D" * 10**7 + "KDDDK"


def test_repaired_turns_repeated_rows_and_empty_table(spark):
    rows = [(1, 0, "user", "Hi.")] * 3 + [(1, 1, "user", "More."), (None, 0, "assistant", "Hm.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = structure_report(df)
    assert {r["conv_id"]: r["audit"] for r in report.collect()} == {1: "KDDR", None: "D"}
    turns = repaired_turns(df, report).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in turns] == [(1, 0, "K", 0, "user", "Hi."), (1, 1, "R", 1, "assistant", "More.")]
    assert repair_summary(df.limit(0)).collect() == []
