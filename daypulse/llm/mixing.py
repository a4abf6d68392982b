"""Mixing sources to target weights with Pfair scheduling.

The rows of each source are dealt into blocks. A source whose target weight is
``q`` of ``Q`` parts gets ``q`` blocks in every cycle of ``Q`` time slots. Its
``j``-th block of a cycle is released at slot ``floor(j * Q / q)`` and due by
``ceil((j + 1) * Q / q)``; every slot goes to the released block that is due
first. At any time a source has then received its exact share give or take
less than one block.

All cycles are alike, so only one is scheduled, whatever the size of the
corpus, and each block finds its slot in it. Once a source has run out its
slots are skipped, which leaves the others in their proportions: nothing is
dropped or repeated.

Small sources, of which there may be any number, share one stream that has the
sum of their weights. In it the ``k``-th row of a source with weight ``w`` comes
at time ``(k + phase) / w``, so these sources keep their proportions too.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.llm.rows import numbered, packed, ranked, read_table, row_hash, unpacked

BLOCK_ROWS = 32
# Slots in a cycle; weights are rounded to this many parts.
CYCLE = 10_000
# Sources with less than one in so many parts of the weight share a stream.
STREAMS = 1_000
# Weights are source sizes to this power: 1 keeps the sizes, 0 makes all equal.
SMOOTHING = 0.5
# Rows of the shared stream that are numbered together, about.
STRETCH_ROWS = 10_000


def cycle_parts(weights: Mapping[str | None, float], cycle: int = CYCLE) -> dict[str | None, int]:
    """Weights as whole parts of ``cycle`` by largest remainder, with at least one for each source."""
    names = sorted(weights, key=lambda s: (s is None, s or ""))
    if not names:
        return {}
    if len(names) > cycle or any(not weights[s] > 0 for s in names):
        raise ValueError("weights must be positive, and a cycle needs a slot for each source")
    total = sum(weights.values())
    exact = {s: weights[s] / total * cycle for s in names}
    parts = {s: max(1, int(exact[s])) for s in names}
    short = cycle - sum(parts.values())
    for s in sorted(names, key=lambda s: parts[s] - exact[s])[: max(short, 0)]:
        parts[s] += 1
    # Sources too small for a part were given one, which the others make up for.
    for _ in range(-short):
        parts[max((s for s in names if parts[s] > 1), key=lambda s: parts[s] - exact[s])] -= 1
    return parts


def schedule(parts: Mapping[str | None, int]) -> list[tuple[str | None, int, int, int]]:
    """One cycle as ``(source, parts, block, slot)``, earliest deadline first."""
    cycle = sum(parts.values())
    waiting = sorted(
        ((j * cycle // q, -(-(j + 1) * cycle // q), i, s, j) for i, (s, q) in enumerate(parts.items()) for j in range(q)),
        key=lambda block: block[:3],
        reverse=True,
    )
    slots, released = [], []
    for slot in range(cycle):
        while waiting and waiting[-1][0] <= slot:
            _, due, i, source, j = waiting.pop()
            heapq.heappush(released, (due, i, j, source))
        _, _, j, source = heapq.heappop(released)
        slots.append((source, parts[source], j, slot))
    return slots


def smoothed_weights(
    df: DataFrame, source: str, power: float = SMOOTHING, streams: int = STREAMS
) -> tuple[dict[str | None, float], float | None]:
    """Target weights of the sources with a stream of their own, and the sum for all others, if any."""
    sizes = df.groupBy(F.col(f"`{source}`").cast("string").alias("source")).agg(
        F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight")
    )
    total = sizes.agg(F.sum("weight")).first()[0] or 0.0
    large = F.col("weight") * streams >= total
    others = sizes.where(~large).agg(F.sum("weight")).first()[0]
    return {r["source"]: r["weight"] for r in sizes.where(large).collect()}, others


def _shared_stream(rows: DataFrame, power: float) -> DataFrame:
    """Add ``number``, the place of each row when the sources are mixed by their size to ``power``."""
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))
    sizes = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("weight").alias("total"))))
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    timed = (
        ranked(rows, "source", "order", "nth")
        .join(sizes, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("time", (F.col("nth") + phase) / F.col("weight"))
        .withColumn("stretch", F.floor(F.col("time") * F.col("total") / STRETCH_ROWS))
    )
    return numbered(timed, "stream", "stretch", ["time", "source", "nth"], "number")


def mix_sources(
    df: DataFrame,
    source: str,
    key: str,
    weights: Mapping[str | None, float],
    others: float | None = None,
    block_rows: int = BLOCK_ROWS,
    power: float = SMOOTHING,
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_place``: sorted by the two, the rows are mixed.

    ``mix_slot`` numbers the time slots and ``mix_place`` the rows of a slot's
    block. Within a source the order is random but fixed by ``key``. Every row
    is kept, NULL keys and repeated rows too; NULL is a source of its own.
    Sources without a weight share the weight ``others``, or else the smallest
    one given, and are mixed with each other by their size to ``power``.
    An empty table stays empty. Columns of the added names are replaced.
    """
    spark = df.sparkSession
    rest = "rest"
    while rest in weights:
        rest += "+"
    parts = cycle_parts({**weights, rest: others or min(weights.values(), default=1.0)})
    kind = T.StructType(
        [T.StructField("in_stream", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("parts", "block", "slot"))]
    )
    slots = spark.createDataFrame(schedule(parts), kind)
    streams = spark.createDataFrame([(s, s) for s in weights], "known string, stream string")
    rows = df.select(
        packed(df).alias("row"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.xxhash64(F.col(f"`{key}`"), row_hash(df)).alias("order"),
    )
    # Both tables are bounded by the length of a cycle.
    rows = rows.join(F.broadcast(streams.withColumn("listed", F.lit(True))), F.col("source").eqNullSafe(F.col("known")), "left")
    rows = rows.withColumn("stream", F.when(F.col("listed"), F.col("stream")).otherwise(F.lit(rest)))
    placed = ranked(rows.where("listed").select("row", "stream", "order"), "stream", "order", "number")
    shared = _shared_stream(rows.where("listed is null").select("row", "source", "stream", "order"), power)
    placed = placed.select("row", "stream", "number").union(shared.select("row", "stream", "number"))
    quotas = slots.groupBy(F.col("in_stream").alias("of_stream")).agg(F.first("parts").alias("quota"))
    placed = placed.join(F.broadcast(quotas), F.col("stream").eqNullSafe(F.col("of_stream")))
    placed = placed.withColumn("nth", F.expr(f"number div {block_rows}"))
    mine = F.col("stream").eqNullSafe(F.col("in_stream")) & (F.col("nth") % F.col("quota") == F.col("block"))
    placed = placed.join(F.broadcast(slots), mine)
    slot = F.expr("nth div quota") * sum(parts.values()) + F.col("slot")
    place = (F.col("number") % block_rows).cast("int")
    return placed.select(*unpacked("row", df.columns, {"mix_slot": slot, "mix_place": place}))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents, with sources weighted by the square root of their size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixed_order(docs)


def mixed_order(docs: DataFrame) -> DataFrame:
    """The documents with ``mix_slot`` and ``mix_place``: in their order any stretch has the target mix."""
    return mix_sources(docs, "source", "doc_id", *smoothed_weights(docs, "source"))
