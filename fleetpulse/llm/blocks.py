"""Blocks of documents that tell each other which keys they share.

Comparing every passage of a corpus with every other needs all of its passages in one order, but
not in one place: documents are dealt into blocks of a few megabytes, each block sends the distinct
keys of its passages to the buckets that own them, and a bucket answers each block with the keys
that matter. A passage repeated a million times costs one key per block, so no group of copies can
fill a task. The text itself is shuffled once; the plans reuse that exchange in every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text per block. A task holds one block at a time, with work arrays of some ten times its size.
BLOCK_BYTES = 4 << 20

MESSAGE = "bucket long, block long, data binary"


def deal(docs: DataFrame, order: Column, text: Column) -> tuple[DataFrame, int]:
    """Documents dealt into blocks: (block, id, text, row), where ``row`` holds the input columns.

    Returns the number of blocks too. It follows the amount of text, so blocks stay equally large.
    """
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, -(-size // BLOCK_BYTES))
    cols = [order.cast("long").alias("id"), text.cast("string").alias("text")]
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    return docs.select(F.pmod(F.xxhash64(*cols), F.lit(n)).alias("block"), *cols, rest), n


def pack(values: np.ndarray) -> bytes:
    """Ascending unsigned integers, as compressed byte planes of their differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    raw = zstandard.decompress(data)
    planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def split_buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket that owns each hash, from its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def by_bucket(bucket: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """The slices of ascending bucket numbers."""
    cuts = np.searchsorted(bucket, np.arange(n + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, slice(int(cuts[k]), int(cuts[k + 1]))


def messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    a, b, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"bucket": pa.array(a, pa.int64()), "block": pa.array(b, pa.int64()), "data": pa.array(data, pa.binary())})


def answer(sent: DataFrame, reply: Callable[[list[int], list[bytes]], list[bytes | None]]) -> DataFrame:
    """Let every bucket answer the blocks that wrote to it; ``None`` sends nothing."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        blocks = table["block"].to_pylist()
        replies = reply(blocks, table["data"].to_pylist())
        return messages([(bucket, b, r) for b, r in zip(blocks, replies) if r is not None])

    return sent.groupBy("bucket").applyInArrow(run, MESSAGE)
