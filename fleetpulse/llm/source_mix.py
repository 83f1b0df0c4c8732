"""Mixing of sources to target weights by weighted fair queueing, with built-in expressions only.

Every source sends its documents in a shuffled order that depends on their content alone. The
virtual finish time of a document is the number of words its source has sent by then, divided by the
source's target. All sources use up their targets at virtual time 1, where the total budget ends, so
the mix is the documents in order of finish time up to there. The document that a source is sending
at that moment is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.line_quality import WORD

# Parts of the hash range; running sums join over these, so no source is summed in one task.
PARTS = 4096


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2
) -> DataFrame:
    """``docs`` with what a weighted mix of their sources takes of each.

    Sources in code point order, null last, get ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; what is left over goes to the others by
    weight. Added: ``size`` (words; null text has none), ``source_size``, ``target`` (of the source),
    ``sent`` (words its source sends before it in each pass) and ``taken`` (words taken, repeats
    counted: ``most`` times ``size`` at most). Reruns agree. Repeated rows are separate documents.
    Input columns with the name of an added one are replaced.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # A key that is never null and sorts null sources last.
    key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"), size.alias("size"),
        F.xxhash64("doc_id", "text").alias("turn"), F.col("doc_id"),
    ).withColumn("part", F.shiftrightunsigned("turn", 64 - PARTS.bit_length() + 1))
    parts = rows.groupBy("key", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_sent", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    targets = source_targets(parts.groupBy("key").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    rows = rows.join(parts.join(targets, "key").drop("part_size"), ["key", "part"])
    inside = Window.partitionBy("key", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("sent", F.col("part_sent") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    end = F.round("target").cast("long")
    taken = sum(
        (F.greatest(F.lit(0), F.least(F.col("size"), end - k * F.col("source_size") - F.col("sent"))) for k in range(most)),
        F.lit(0),
    )
    added = {c: F.col(c) for c in ("size", "source_size", "target", "sent")} | {"taken": taken.cast("long")}
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return rows.select(*own, *[c.alias(k) for k, c in added.items()])


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """``sources`` (one row per ``key`` with ``source_size``) with their ``target``, weighted in order of ``key``.

    Filling all sources at speeds in proportion to their weights, those with the least room per
    weight are full first; the level at which the budget runs out follows from running sums.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    room = sources.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "key")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_ = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    level = F.max("level").over(everything)
    return room.withColumn("level", (budget - full) / open_).select(
        "key", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target")
    )


def draw(mixed: DataFrame, most: int = 2) -> DataFrame:
    """The documents of a mix in order of their virtual finish time, each as often as it is taken.

    Documents stay whole here: one that the end of the budget cuts is in if at least half of it is.
    """
    turn = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("pass")
    start: Column = F.col("pass") * F.col("source_size") + F.col("sent")
    return (
        mixed.filter("taken > 0").select("*", turn)
        .filter(F.col("target") - start >= F.col("size") / 2)
        .withColumn("finish", (start + F.col("size")) / F.col("target"))
        .orderBy("finish", "source", "doc_id", "pass")
        .drop("pass", "finish", "size", "source_size", "target", "sent", "taken")
    )
