"""Placing rows on shards with a consistent-hash ring and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash positions, and
a row belongs to the first point at or after the hash of its key. A shard
takes its own rows, in ring order, until it holds its fair share. Rows beyond
that continue clockwise and fill the free places of other shards in the order
in which they meet them. Row counts of any two shards differ by one at most,
and only the overflow moves.

Only the number of rows in each arc of the ring is needed to decide how many
rows overflow and where to, so that plan is made by window functions on a
table whose size depends on the ring alone. Rows are then ranked within their
arc and looked up in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.llm.rows import numbered, packed, read_table, row_hash, unpacked

SHARDS = 16
VIRTUAL_NODES = 128
# The ring has 2^32 positions, cut into equal cells in which arcs are looked up.
RING = 1 << 32
CELLS = 4096
# Time slots of a mixed order whose rows are numbered together.
STRETCH = 1000


def ring_arcs(spark: SparkSession, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """The ring as arcs ``(arc, cell, low, high, owner)``, numbered clockwise.

    Arcs end at virtual nodes and at cell borders: at most
    ``shards * virtual_nodes + CELLS`` rows, whatever the data.
    """
    node = F.col("id")
    points = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(node % shards, F.floor(node / shards), F.lit("virtual node")), F.lit(RING)).alias("high"),
        (node % shards).cast("int").alias("point"),
    )
    borders = spark.range(CELLS).select(
        ((F.col("id") + 1) * (RING // CELLS) - 1).alias("high"), F.lit(None).cast("int").alias("point")
    )
    clockwise = Window.orderBy("high", "point")
    onwards = clockwise.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = clockwise.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        points.union(borders)
        .select(
            F.row_number().over(clockwise).alias("arc"),
            (F.lag("high", 1, -1).over(clockwise) + 1).alias("low"),
            "high",
            # After the last point the ring goes on at the first.
            F.coalesce(
                F.first("point", ignorenulls=True).over(onwards), F.first("point", ignorenulls=True).over(whole)
            ).alias("owner"),
        )
        .where("low <= high")
        .select("arc", F.floor(F.col("low") / (RING // CELLS)).alias("cell"), "low", "high", "owner")
    )


def placement(arcs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Which ranks of each arc go to which shard: ``(arc, first, last, shard, slot)``.

    ``counts`` has the rows ``n`` of each arc. ``slot`` is the place in the
    shard of the row ranked ``first``.
    """
    everything = Window.partitionBy()
    own = Window.partitionBy("owner")
    own_order = own.orderBy("arc")
    loads = (
        arcs.join(counts, "arc", "left")
        .select("arc", "owner", F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("total", F.sum("n").over(everything))
        .withColumn("share", F.expr(f"total div {shards} + int(owner < total % {shards})"))
        .withColumn("before", F.sum("n").over(own_order) - F.col("n"))
        .withColumn("kept", F.greatest(F.lit(0), F.least(F.col("n"), F.col("share") - F.col("before"))))
        .withColumn("over", F.col("n") - F.col("kept"))
        .withColumn("all_over", F.sum("over").over(everything))
        .withColumn("own_kept", F.sum("kept").over(own))
        # The free places of a shard are dealt evenly to its arcs.
        .withColumn("nth", F.row_number().over(own_order))
        .withColumn("arcs", F.count(F.lit(1)).over(own))
        .withColumn("free_before", F.expr("(share - own_kept) * (nth - 1) div arcs"))
        .withColumn("free", F.expr("(share - own_kept) * nth div arcs") - F.col("free_before"))
        # Begin where the fewest rows are under way: from there, the k-th row
        # that overflows always comes before the k-th free place.
        .withColumn("under_way", F.sum(F.col("over") - F.col("free")).over(Window.orderBy("arc")))
        .withColumn("start", F.min(F.struct("under_way", "arc")).over(everything)["arc"])
        .withColumn("after_start", F.struct(F.col("arc") <= F.col("start"), "arc"))
    )
    travel = Window.orderBy("after_start")
    loads = loads.withColumn("over_from", F.sum("over").over(travel) - F.col("over")).withColumn(
        "free_from", F.sum("free").over(travel) - F.col("free")
    )
    leaving = loads.where("over > 0").select(
        F.col("over_from").alias("at"),
        F.struct("arc", "kept", "over_from", "all_over").alias("leaves"),
        F.lit(None).alias("enters"),
    )
    entering = loads.where("free > 0").select(
        F.col("free_from").alias("at"),
        F.lit(None).alias("leaves"),
        F.struct("owner", (F.col("own_kept") + F.col("free_before")).alias("slot"), "free_from").alias("enters"),
    )
    line = Window.orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = (
        leaving.unionByName(entering)
        .select(
            "at",
            F.last("leaves", ignorenulls=True).over(so_far).alias("leaves"),
            F.last("enters", ignorenulls=True).over(so_far).alias("enters"),
            F.lead("at").over(line).alias("next"),
        )
        .withColumn("length", F.expr("coalesce(next, leaves.all_over) - at"))
        .where("length > 0")
        .withColumn("first", F.expr("leaves.kept + at - leaves.over_from + 1"))
        .select(
            "leaves.arc",
            "first",
            (F.col("first") + F.col("length") - 1).alias("last"),
            F.col("enters.owner").alias("shard"),
            F.expr("enters.slot + at - enters.free_from").alias("slot"),
        )
    )
    stayed = loads.where("kept > 0").select(
        "arc", F.lit(1).alias("first"), F.col("kept").alias("last"), F.col("owner").alias("shard"), F.col("before").alias("slot")
    )
    return stayed.union(moved)


def shard_rows(df: DataFrame, key: str, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, gapless in each shard).

    Every row is placed, repeated rows and NULL keys too; an empty table stays
    empty. Rows with equal keys hash to one position and are ordered by their
    other columns. Columns named ``shard`` or ``slot`` are replaced.
    """
    arcs = ring_arcs(df.sparkSession, shards, virtual_nodes)
    position = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(RING))
    on_ring = df.select(packed(df).alias("row"), position.alias("position"), row_hash(df).alias("tie")).withColumn(
        "at_cell", F.floor(F.col("position") / (RING // CELLS))
    )
    in_arc = (F.col("at_cell") == F.col("cell")) & F.col("position").between(F.col("low"), F.col("high"))
    # The ring's size is fixed by its parameters, so broadcasting it is safe.
    found = on_ring.join(F.broadcast(arcs), in_arc)
    plan = placement(arcs, found.groupBy("arc").agg(F.count(F.lit(1)).alias("n")), shards)
    plan = plan.select(F.col("arc").alias("from_arc"), "first", "last", "shard", F.col("slot").alias("first_slot"))
    in_plan = (F.col("arc") == F.col("from_arc")) & F.col("rank").between(F.col("first"), F.col("last"))
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("position", "tie"))
    placed = found.select("row", "arc", rank.alias("rank")).join(F.broadcast(plan), in_plan)
    slot = F.col("first_slot") + F.col("rank") - F.col("first")
    return placed.select(*unpacked("row", df.columns, {"shard": F.col("shard").cast("int"), "slot": slot.cast("long")}))


def shard_mixed_rows(df: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Like ``shard_rows``, for rows with ``mix_slot`` and ``mix_place``, which give way to ``shard`` and ``slot``.

    The slots of each shard follow the mixed order, so that every shard is
    read in the target mix.
    """
    dealt = shard_rows(df, key, shards)
    rows = dealt.select(
        packed(dealt).alias("row"), "shard", "mix_slot", "mix_place", F.expr(f"mix_slot div {STRETCH}").alias("stretch")
    )
    placed = numbered(rows, "shard", "stretch", ["mix_slot", "mix_place"], "slot")
    kept = [c for c in df.columns if c not in ("mix_slot", "mix_place")]
    return placed.select(*unpacked("row", kept, {"shard": F.col("shard"), "slot": F.col("slot")}))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(sized, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
