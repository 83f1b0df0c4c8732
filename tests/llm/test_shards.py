"""Hilbert-curve shards: the curve itself, even cuts, odd rows and pruning of written files."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.curve_shards import curve_index, shard_by_curve, write_shards


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_curve_visits_every_cell_and_moves_to_neighbours(spark, dimensions):
    bits, side = 2, 4
    cells = spark.range(side**dimensions).select(
        *[(F.floor(F.col("id") / side**k) % side).cast("int").alias(f"x{k}") for k in range(dimensions)]
    )
    index = curve_index([F.col(f"x{k}") for k in range(dimensions)], bits)
    rows = sorted((r[-1], r[:-1]) for r in map(tuple, cells.select("*", index).collect()))
    assert [i for i, _ in rows] == list(range(side**dimensions))
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for (_, a), (_, b) in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(odd_docs):
    docs = odd_docs.withColumn("shard", F.lit("of the input")).withColumn("size", F.length("text"))
    for shards in (1, 4, 40):
        rows = shard_by_curve(docs, ["source", "row", "size"], shards, ["doc_id", "text", "row"]).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        counts = [len(slots[s]) for s in range(shards)]
        assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows) == odd_docs.count()
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        kept = Counter((r.doc_id, r.text, r.source, r.row) for r in rows)
        assert kept == Counter(map(tuple, odd_docs.collect()))
    assert shard_by_curve(docs.limit(0), ["source", "size"], 4, ["doc_id"]).count() == 0


def test_written_shards_prune_in_every_dimension(spark, tmp_path):
    rows = spark.range(20_000).select(
        "id", F.concat(F.lit("https://host"), F.lpad((F.col("id") * 7919 % 100).cast("string"), 2, "0")).alias("host"),
        (F.col("id") * 104_729 % 10_007).alias("size"), (F.col("id") * 1_299_709 % 1009).alias("day"),
    )
    write_shards(shard_by_curve(rows, ["host", "size", "day"], 64, ["id"]), str(tmp_path / "shards"))
    files = list((tmp_path / "shards").rglob("*.parquet"))
    assert len(files) == 64
    for column, value in (("host", "https://host42"), ("size", 5000), ("day", 500)):
        hit = 0
        for file in files:
            meta = pq.ParquetFile(file).metadata
            place = meta.schema.names.index(column)
            stats = [meta.row_group(g).column(place).statistics for g in range(meta.num_row_groups)]
            hit += any(s.min <= value <= s.max for s in stats)
        assert hit <= 32, column
