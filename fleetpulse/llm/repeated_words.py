"""Removal of word passages that occur more than once in the corpus.

Every word covered by a run of ``size`` words that also starts anywhere else is removed, the first
occurrence included. Passages are found through fixed anchors, over blocks (see ``blocks``):

1. Each document is cut into reference blocks of about half of ``size`` words that do not overlap,
   so that any run of ``size`` words holds a whole one. All reference blocks are indexed and probed
   with every rolling window of the same length.
2. Hits are extended: each run of ``size`` words around a hit is compared with all others of its
   kind. Runs that follow each other join into maximal repeats.
3. Each block cuts the words that repeats cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm import blocks
from fleetpulse.llm.words import inside, run_hashes, text_buffer, word_table

_LOW = np.uint64((1 << 30) - 1)


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept words, joined by one space, plus ``n_words`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are passed on. Null text has no words and
    stays null. Repeated rows repeat each other's words, so both lose them. An empty table gives an
    empty result.
    """
    if size < 2:
        raise ValueError("size must be 2 or more")
    anchor = (size + 1) // 2
    dealt, n = blocks.deal(docs, F.xxhash64("doc_id"), F.col("text"))
    grouped = dealt.groupBy("block")
    probes = grouped.applyInArrow(lambda t: _send_probes(t, anchor, n), blocks.MESSAGE)
    hits = blocks.answer(probes, _hits)
    runs = grouped.cogroup(hits.groupBy("block")).applyInArrow(
        lambda t, a: _send_runs(t, a, anchor, size, n), blocks.MESSAGE
    )
    repeats = blocks.answer(runs, _repeats)
    schema = StructType([dealt.schema["row"], dealt.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    cut = grouped.cogroup(repeats.groupBy("block")).applyInArrow(lambda t, a: _cut(t, a, size), schema)
    own = [
        F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
        for c in docs.columns if c not in ("n_words", "n_removed")
    ]
    return cut.select(*own, "n_words", "n_removed")


def _send_probes(table: pa.Table, anchor: int, n: int) -> pa.Table:
    """To each bucket the distinct rolling windows; two low bits mark reference blocks and windows seen twice."""
    _, _, hashes, first = word_table(*text_buffer(table["text"]))
    keys, fits = run_hashes(hashes, anchor), inside(first, anchor)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    reference = place[: len(keys)][fits] % anchor == 0
    keys = keys[fits]
    if not len(keys):
        return blocks.messages([])
    keys = blocks.split_buckets(keys, n) << np.uint64(30) | keys & _LOW
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    marks = np.logical_or.reduceat(reference[order], firsts) * 2 + (np.diff(np.append(firsts, len(keys))) > 1)
    keys = keys[firsts]
    values = ((keys & _LOW) << np.uint64(2) | marks.astype(np.uint64)).astype(np.uint32)
    block = table["block"][0].as_py()
    return blocks.messages([(k, block, blocks.pack(values[s])) for k, s in blocks.by_bucket(keys >> np.uint64(30), n)])


def _hits(senders: list[int], data: list[bytes]) -> list[bytes | None]:
    """The windows that equal a reference block elsewhere."""
    sets = [blocks.unpack(d, np.uint32) for d in data]
    joined = np.sort(np.concatenate(sets))
    keys = joined >> np.uint32(2)
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    marks = np.bitwise_or.reduceat(joined & np.uint32(3), firsts)
    several = (marks & 1 == 1) | (np.diff(np.append(firsts, len(keys))) > 1)
    found = keys[firsts][several & (marks & 2 == 2)]
    own = [np.intersect1d(s >> np.uint32(2), found, assume_unique=True) for s in sets]
    return [blocks.pack(s) if len(s) else None for s in own]


def _member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are among the ascending ``values``."""
    if not len(values):
        return np.zeros(len(wanted), dtype=bool)
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def _covered(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie between ``before`` places ahead of a start and ``after`` behind it."""
    marks = np.zeros(n + 1, np.int32)
    np.add.at(marks, np.maximum(starts - before, 0), 1)
    np.add.at(marks, np.minimum(starts + after, n), -1)
    return np.cumsum(marks[:-1], dtype=np.int32) > 0


def _send_runs(table: pa.Table, answers: pa.Table, anchor: int, size: int, n: int) -> pa.Table:
    """To each bucket the distinct runs around hits; the lowest bit marks runs seen twice."""
    if not len(table) or not len(answers):
        return blocks.messages([])
    found = np.sort(np.concatenate([
        np.uint64(k << 30) | blocks.unpack(d, np.uint32).astype(np.uint64)
        for k, d in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist())
    ]))
    _, _, hashes, first = word_table(*text_buffer(table["text"]))
    keys = run_hashes(hashes, anchor)
    hit = _member(found, blocks.split_buckets(keys, n) << np.uint64(30) | keys & _LOW) & inside(first, anchor)
    runs, fits = run_hashes(hashes, size), inside(first, size)
    near = _covered(np.flatnonzero(hit), size - anchor, 1, len(hashes))[: len(runs)]
    runs = np.sort(runs[near & fits] >> np.uint64(1) << np.uint64(1))
    if not len(runs):
        return blocks.messages([])
    firsts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    runs = runs[firsts] | (np.diff(np.append(firsts, len(runs))) > 1).astype(np.uint64)
    block = table["block"][0].as_py()
    return blocks.messages([(k, block, blocks.pack(runs[s])) for k, s in blocks.by_bucket(blocks.split_buckets(runs, n), n)])


def _repeats(senders: list[int], data: list[bytes]) -> list[bytes | None]:
    sets = [blocks.unpack(d, np.uint64) for d in data]
    joined = np.concatenate(sets)
    values, counts = np.unique(joined >> np.uint64(1), return_counts=True)
    found = np.union1d(values[counts > 1], joined[joined & np.uint64(1) == 1] >> np.uint64(1))
    own = [np.intersect1d(s >> np.uint64(1), found, assume_unique=True) for s in sets]
    return [blocks.pack(s) if len(s) else None for s in own]


def _cut(table: pa.Table, answers: pa.Table, size: int) -> pa.Table:
    body, offsets = text_buffer(table["text"])
    starts, ends, hashes, first = word_table(body, offsets)
    removed = np.zeros(len(hashes), dtype=bool)
    if len(answers):
        found = np.sort(np.concatenate([blocks.unpack(d, np.uint64) for d in answers["data"].to_pylist()]))
        again = _member(found, run_hashes(hashes, size) >> np.uint64(1)) & inside(first, size)
        removed = _covered(np.flatnonzero(again), 0, size, len(hashes))
    before = np.append(0, np.cumsum(removed))[first]
    texts = join_words(body, starts[~removed], ends[~removed], first - before)
    null = table["text"].combine_chunks().is_null()
    return pa.table({
        "row": table["row"], "text": pa.compute.if_else(null, None, texts),
        "n_words": np.diff(first), "n_removed": np.diff(before),
    })


def join_words(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """One string per text: its words joined by a space; ``first`` holds each text's first word and the total."""
    gap = np.ones(len(starts), np.int64)
    gap[first[1:][np.diff(first) > 0] - 1] = 0
    sizes = ends - starts + gap
    total = np.append(0, np.cumsum(sizes))
    places = np.repeat(starts - total[:-1], sizes) + np.arange(int(total[-1]))
    joined = np.append(body, np.uint8(32))[places]
    joined[(total[1:] - 1)[gap == 1]] = 32
    buffers = [None, pa.py_buffer(total[first].astype(np.int64)), pa.py_buffer(joined)]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, buffers).cast(pa.string())
