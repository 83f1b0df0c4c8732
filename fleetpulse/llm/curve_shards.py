"""Shards for file pruning: rows in the order of a Hilbert curve through several metadata dimensions.

Each dimension is cut into levels that hold about equally many rows. The curve visits every cell of the
grid of levels and moves to a neighbour each time, so a run of its rows stays narrow in all dimensions at
once, and a reader that filters on any of them can skip most shards. Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetpulse.operators.common import materialize

# Bits of a level: 32 levels in each dimension.
BITS = 5
# monotonically_increasing_id numbers the rows of a partition in its lower bits.
ROW_BITS = 33


def shard_by_curve(rows: DataFrame, dimensions: list[str], shards: int, ties: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), in numbers of rows at most one apart.

    ``dimensions`` are two to four columns of numbers or strings; null is the lowest value. Rows of one
    cell of the grid follow each other by ``ties``, which should tell all rows apart, or reruns can
    differ. Repeated rows get a slot each. With fewer rows than shards, the last shards stay empty; an
    empty table gives an empty result. Input columns named like an added one are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    index = curve_index(_levels(rows, dimensions))
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), index.alias("index"), *[F.col(f"`{c}`").alias(f"tie_{n}") for n, c in enumerate(ties)])
    # Written once: the numbers of partition and row hold for one run of the sort.
    placed = materialize(
        keyed.orderBy("index", *[f"tie_{n}" for n in range(len(ties))]).select("row", F.monotonically_increasing_id().alias("number"))
    ).withColumn("part", F.shiftright("number", ROW_BITS))
    # One row per partition of the sort.
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    place = F.col("before") + F.col("number").bitwiseAND((1 << ROW_BITS) - 1)
    cut = placed.join(parts, "part").select("row", place.alias("place"), F.expr(f"total DIV {shards}").alias("least"), (F.col("total") % shards).alias("larger"))
    shard = F.expr("IF(place < larger * (least + 1), place DIV (least + 1), larger + (place - larger * (least + 1)) DIV greatest(least, 1))")
    cut = cut.withColumn("shard", shard.cast("int"))
    slot = F.expr("place - shard * least - least(shard, larger)").alias("slot")
    return cut.select(*[F.col(f"row.`{c}`").alias(c) for c in own], "shard", slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own, rows in order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _levels(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """The level of each dimension, from cuts at equal shares of all its rows."""
    texts = [c for c in dimensions if isinstance(rows.schema[c].dataType, StringType)]
    shared = {}
    if texts:
        ends = rows.agg(*[f(f"`{c}`").alias(f"{f.__name__}_{n}") for n, c in enumerate(texts) for f in (F.min, F.max)]).first()
        for n, c in enumerate(texts):
            # All values share the bytes that the first and the last one share.
            pair = [(ends[f"{f}_{n}"] or "").encode() for f in ("min", "max")]
            shared[c] = next((i for i, (x, y) in enumerate(zip(*pair)) if x != y), min(map(len, pair)))
    numbers = [_number(c, shared[c]) if c in shared else F.col(f"`{c}`").cast("double") for c in dimensions]
    points = F.array(*[F.lit(k / (1 << BITS)) for k in range(1, 1 << BITS)])
    cuts = rows.agg(*[F.percentile_approx(x, points).alias(str(n)) for n, x in enumerate(numbers)]).first()
    return [
        F.coalesce(sum(((x > F.lit(cut)).cast("int") for cut in sorted(set(found or []))), F.lit(0)), F.lit(0))
        for x, found in zip(numbers, cuts)
    ]


def _number(name: str, skip: int) -> Column:
    """The six bytes after the first ``skip`` as a number, in the order of the strings."""
    return F.expr(f"cast(conv(rpad(hex(substring(cast(`{name}` AS BINARY), {skip + 1}, 6)), 12, '0'), 16, 10) AS DOUBLE)")


def curve_index(levels: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these levels, each below 2**bits."""
    corners = 1 << len(levels)
    steps = F.array(*[F.lit(s) for s in _curve_steps(len(levels))])
    path = F.array(*[
        sum((F.shiftright(level, bit).bitwiseAND(1) * (1 << k) for k, level in enumerate(levels)), F.lit(0))
        for bit in reversed(range(bits))
    ])

    def step(state: Column, corner: Column) -> Column:
        move = F.get(steps, state["turn"] * corners + corner)
        return F.struct((state["index"] * corners + move % corners).alias("index"), F.floor(move / corners).cast("int").alias("turn"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(path, start, step, lambda state: state["index"])


def _curve_steps(dimensions: int) -> list[int]:
    """For each turn of the curve and corner of a cube: the corner's place, and ``corners`` times the turn inside it.

    A turn is the corner where the curve enters the cube and the axis along which it leaves.
    """
    corners = 1 << dimensions
    gray = [i ^ i >> 1 for i in range(corners)]

    def rotate(x: int, by: int) -> int:
        by %= dimensions
        return (x << by | x >> dimensions - by) & corners - 1

    steps = []
    for entry in range(corners):
        for axis in range(dimensions):
            for corner in range(corners):
                place = gray.index(rotate(corner ^ entry, -axis - 1))
                inner, along = 0, 0
                if place:
                    inner = gray[(place - 1) // 2 * 2]
                    odd = place - 1 + place % 2
                    along = (odd ^ odd + 1).bit_length() - 1
                turn = (entry ^ rotate(inner, axis + 1)) * dimensions + (axis + along + 1) % dimensions
                steps.append(place + corners * turn)
    return steps
