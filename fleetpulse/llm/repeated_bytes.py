"""Removal of long byte strings that an earlier document already holds.

Every byte covered by a string of ``width`` bytes that also starts in a document with a smaller id
is removed. Documents are compared in three steps over blocks (see ``blocks``):

1. Each window of ``width`` bytes is filed under the smallest hash of the 16-byte grams within it,
   which equal windows share. Consecutive windows with the same gram form a segment. Blocks find
   out which grams occur in more than one document.
2. Blocks send the distinct segments under those grams. A common phrase draws all its surroundings
   under one gram; the windows of such a crowded gram go out one by one instead, each to the bucket
   of its own hash, so that no bucket has to hold them all. A bucket puts the windows of its segments
   in suffix order by deep-shallow sorting; equal windows are then neighbours, and the smallest
   document id among them owns the window.
3. Each block marks the windows that a smaller document owns and cuts what they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm import blocks
from fleetpulse.llm.suffix_order import rank_windows
from fleetpulse.llm.words import STEP, mix, span_hashes, text_buffer

GRAM = 16
_LOW = np.uint64((1 << 31) - 1)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def remove_repeated_bytes(docs: DataFrame, width: int = 50, crowd: int = 1 << 19) -> DataFrame:
    """``docs`` with its text cut, plus ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are passed on. A cut can
    split a character: its remaining bytes are in ``kept`` but not in ``text``. Null text counts as
    empty and stays null. A null ``doc_id`` ranks after all others. Rows that share a ``doc_id``
    are one document here: they do not cut each other. An empty table gives an empty result.
    ``crowd`` is the number of windows under one gram above which they are spread over all buckets;
    it bounds memory and does not change the result.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be {2 * GRAM} or more")
    dealt, n = blocks.deal(docs, F.col("doc_id"), F.col("text"))
    grouped = dealt.groupBy("block")
    grams = grouped.applyInArrow(lambda t: _send_grams(t, width, n), blocks.MESSAGE)
    shared = blocks.answer(grams, lambda b, d: _shared_grams(d, crowd // (width - GRAM + 1)))
    segments = grouped.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, a: _send_segments(t, a, width, n), blocks.MESSAGE
    )
    owned = blocks.answer(segments, lambda b, d: _segment_owners(d, width))
    schema = StructType([dealt.schema["row"], dealt.schema["text"]]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    cut = grouped.cogroup(owned.groupBy("block")).applyInArrow(lambda t, a: _cut(t, a, width), schema)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    own = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return cut.select(*own, *added)


def _segments(body: np.ndarray, offsets: np.ndarray, width: int):
    """First window, end window, gram key and content hash of every segment.

    They depend on each document alone, not on its place in the buffer: the same rows give the same
    segments in any order.
    """
    n = len(body) - width + 1
    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2]
    marks = np.zeros(len(body) + 1, np.int8)  # windows that would leave their document
    np.add.at(marks, np.maximum(offsets[:-1], offsets[1:] - width + 1), 1)
    np.add.at(marks, offsets[1:], -1)
    fits = np.cumsum(marks, dtype=np.int8) == 0
    for a in range(0, max(n, 0), STEP):
        b = min(n, a + STEP)
        part = body[a : b + width - 1]
        lowest = _sliding_minimum(_gram_hashes(part), width - GRAM + 1)
        ok = fits[a:b]
        turn = np.ones(b - a + 1, dtype=bool)
        turn[1:-1] = (lowest[1:] != lowest[:-1]) | (ok[1:] != ok[:-1])
        starts = np.flatnonzero(turn[:-1] & ok)
        ends = np.flatnonzero(turn[1:] & ok) + 1
        found.append((starts + a, ends + a, mix(lowest[starts]), span_hashes(part, starts, ends + width - 1)))
    starts, ends, keys, contents = (np.concatenate(x) for x in zip(*found))
    # A segment that runs on across a step was found in parts.
    heads = np.flatnonzero(np.append(True, (starts[1:] != ends[:-1]) | (keys[1:] != keys[:-1]))[: len(starts)])
    tails = np.append(heads[1:], len(starts)) - 1
    for i, j in zip(heads[tails > heads].tolist(), tails[tails > heads].tolist()):
        ends[i] = ends[j]
        whole = body[starts[i] : ends[i] + width - 1]
        contents[i] = span_hashes(whole, np.array([0]), np.array([len(whole)]))[0]
    return starts[heads], ends[heads], keys[heads], contents[heads]


def _single_windows(body: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Content hash of each window of ``width`` bytes, by ascending start."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(body) + STEP, STEP)).tolist()
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            own = starts[a:b] - k * STEP
            hashes[a:b] = span_hashes(body[k * STEP : (k + 1) * STEP + width], own, own + width)
    return hashes


def _gram_hashes(part: np.ndarray) -> np.ndarray:
    hashes, factor, size = _CODES[part], 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _send_grams(table: pa.Table, width: int, n: int) -> pa.Table:
    """To each bucket its grams; the lowest bit says that several documents of the block hold it.

    A gram comes once for every ``width - GRAM + 1`` distinct windows under it, as many as one place covers.
    """
    body, offsets = text_buffer(table["text"])
    starts, ends, keys, contents = _segments(body, offsets, width)
    if not len(starts):
        return blocks.messages([])
    ids = _ids(table)[np.searchsorted(offsets, starts, "right") - 1]
    keys = blocks.split_buckets(keys, n) << np.uint64(31) | keys & _LOW
    order = np.lexsort((contents, keys))
    keys, ids, contents = keys[order], ids[order], contents[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(ids, firsts) != np.maximum.reduceat(ids, firsts)
    windows = np.add.reduceat((ends - starts)[order] * np.append(True, contents[1:] != contents[:-1]), firsts)
    times = np.maximum(-(-windows // (width - GRAM + 1)), 1)
    keys, several = np.repeat(keys[firsts], times), np.repeat(several, times)
    values = ((keys & _LOW) << np.uint64(1) | several.astype(np.uint64)).astype(np.uint32)
    block = table["block"][0].as_py()
    return blocks.messages([(k, block, blocks.pack(values[s])) for k, s in blocks.by_bucket(keys >> np.uint64(31), n)])


def _shared_grams(data: list[bytes], most: int) -> list[bytes | None]:
    """The grams of several documents; the lowest bit marks those that came more than ``most`` times."""
    lists = [blocks.unpack(d, np.uint32) for d in data]
    values, counts = np.unique(np.concatenate(lists) >> np.uint32(1), return_counts=True)
    crowded = values[counts > most]
    sets = [x[np.append(True, x[1:] != x[:-1])] for x in lists]
    joined = np.concatenate(sets)
    values, counts = np.unique(joined >> np.uint32(1), return_counts=True)
    shared = np.union1d(values[counts > 1], joined[joined & np.uint32(1) == 1] >> np.uint32(1))
    marked = shared << np.uint32(1) | _find(crowded, shared)[0].astype(np.uint32)
    own = [marked[_find(s >> np.uint32(1), shared)[0]] for s in sets]
    return [blocks.pack(s) if len(s) else None for s in own]


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ascending ``values``, and where."""
    if not len(values):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return values[place] == wanted, place


def _send_segments(table: pa.Table, answers: pa.Table, width: int, n: int) -> pa.Table:
    """To each bucket the distinct segments under its shared grams, with the smallest id that holds each."""
    if not len(table) or not len(answers):
        return blocks.messages([])
    shared = np.sort(np.concatenate([
        np.uint64(k << 32) | blocks.unpack(d, np.uint32).astype(np.uint64)
        for k, d in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist())
    ]))
    body, offsets = text_buffer(table["text"])
    starts, ends, keys, contents = _segments(body, offsets, width)
    bucket = blocks.split_buckets(keys, n)
    hit, place = _find(shared >> np.uint64(1), bucket << np.uint64(31) | keys & _LOW)
    crowded = hit.copy()
    crowded[hit] = shared[place[hit]] & np.uint64(1) == 1
    hit &= ~crowded
    single = _positions(starts[crowded], (ends - starts)[crowded])
    hashes = _single_windows(body, single, width)
    starts, ends = np.append(starts[hit], single), np.append(ends[hit] + width - 1, single + width)
    bucket, contents = np.append(bucket[hit], blocks.split_buckets(hashes, n)), np.append(contents[hit], hashes)
    ids = _ids(table)[np.searchsorted(offsets, starts, "right") - 1]
    order = np.lexsort((ids, contents, bucket))
    keep = order[np.append(True, contents[order][1:] != contents[order][:-1])]  # the smallest id of each
    starts, sizes, ids = starts[keep], (ends - starts)[keep], ids[keep]
    block = table["block"][0].as_py()
    return blocks.messages([
        (k, block, _pack_segments(body, starts[s], sizes[s], ids[s])) for k, s in blocks.by_bucket(bucket[keep], n)
    ])


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _pack_segments(body: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    numbers = np.concatenate([[len(sizes)], sizes, ids]).astype(np.int64)
    planes = numbers[1:].view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.compress(numbers[:1].tobytes() + planes + body[_positions(starts, sizes)].tobytes(), 3)


def _unpack_segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    numbers = np.ascontiguousarray(raw[8 : 8 + 16 * n].reshape(8, -1).T).view(np.int64).ravel()
    return numbers[:n], numbers[n:], raw[8 + 16 * n :]


def _segment_owners(data: list[bytes], width: int) -> list[bytes]:
    """For each block its segments' content hashes, owners and the windows that still smaller ids own."""
    parts = [_unpack_segments(d) for d in data]
    sizes, ids, body = (np.concatenate(x) for x in zip(*parts))
    ends = np.cumsum(sizes)
    contents = span_hashes(body, ends - sizes, ends)
    distinct, one, group = np.unique(contents, return_index=True, return_inverse=True)
    owners = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owners, group, ids)
    count = sizes[one] - width + 1
    segment = np.repeat(np.arange(len(one)), count)
    windows = np.lib.stride_tricks.sliding_window_view(body, width)[_positions((ends - sizes)[one], count)]
    order, firsts = rank_windows(windows)
    lowest = np.minimum.reduceat(owners[segment[order]], firsts)
    owner = np.empty(len(order), np.int64)
    owner[order] = np.repeat(lowest, np.diff(np.append(firsts, len(order))))
    lost = owner < owners[segment]
    edge = np.append(True, segment[1:] != segment[:-1])
    first = np.flatnonzero(lost & (edge | ~np.append(False, lost[:-1])))
    last = np.flatnonzero(lost & (np.append(edge[1:], True) | ~np.append(lost[1:], False))) + 1
    base = (np.cumsum(count) - count)[segment[first]]
    spans = np.stack([segment[first], first - base, last - base], axis=1)
    replies, at = [], 0
    for part in parts:
        own = np.unique(group[at : at + len(part[0])])
        at += len(part[0])
        here, place = _find(own, spans[:, 0])
        cuts = np.concatenate([place[here, None], spans[here, 1:]], axis=1)
        numbers = np.concatenate([[len(own)], owners[own], cuts.ravel()]).astype(np.int64)
        planes = numbers[1:].view(np.uint8).reshape(-1, 8).T.tobytes()
        known = blocks.pack(distinct[own])
        replies.append(np.int64(len(known)).tobytes() + known + zstandard.compress(numbers[:1].tobytes() + planes, 1))
    return replies


def _unpack_owners(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    split = 8 + int(np.frombuffer(data[:8], np.int64)[0])
    raw = np.frombuffer(zstandard.decompress(data[split:]), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    numbers = np.ascontiguousarray(raw[8:].reshape(8, -1).T).view(np.int64).ravel()
    return blocks.unpack(data[8:split], np.uint64), numbers[:n], numbers[n:].reshape(-1, 3)


def _removed(body: np.ndarray, offsets: np.ndarray, ids: np.ndarray, answers: list[bytes], width: int) -> np.ndarray:
    """Which bytes of a block are covered by windows that a smaller document owns."""
    removed = np.zeros(len(body), dtype=bool)
    if not answers:
        return removed
    parts = [_unpack_owners(d) for d in answers]
    base = np.cumsum([0] + [len(p[0]) for p in parts])
    known, owners = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    spans = np.concatenate([p[2] + np.array([b, 0, 0]) for p, b in zip(parts, base)])
    order = np.argsort(known)
    known = known[order]
    starts, ends, _, contents = _segments(body, offsets, width)
    hit, _ = _find(known, contents)
    # Where a segment is unknown but its first window is not, all its windows were sent one by one.
    crowded = ~hit
    crowded[crowded] = _find(known, _single_windows(body, starts[~hit], width))[0]
    single = _positions(starts[crowded], (ends - starts)[crowded])
    starts, ends = np.append(starts[hit], single), np.append(ends[hit], single + 1)
    contents = np.append(contents[hit], _single_windows(body, single, width))
    hit, place = _find(known, contents)
    starts, ends, entry = starts[hit], ends[hit], order[place[hit]]
    own = ids[np.searchsorted(offsets, starts, "right") - 1]
    whole = owners[entry] < own
    # Windows within a segment that this document owns, but for those that smaller ones hold too.
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    low, high = np.searchsorted(spans[:, 0], entry[~whole]), np.searchsorted(spans[:, 0], entry[~whole], "right")
    inner = spans[_positions(low, high - low)]
    shift = np.repeat(starts[~whole], high - low)
    marks = np.zeros(len(body) + 1, np.int32)
    np.add.at(marks, np.concatenate([starts[whole], shift + inner[:, 1]]), 1)
    np.add.at(marks, np.concatenate([ends[whole], shift + inner[:, 2]]) + width - 1, -1)
    return np.cumsum(marks[:-1], dtype=np.int32) > 0


def _cut(table: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    body, offsets = text_buffer(table["text"])
    removed = _removed(body, offsets, _ids(table), answers["data"].to_pylist(), width)
    before = np.append(0, np.cumsum(removed, dtype=np.int64))[offsets]
    first = removed.copy()
    first[1:] &= ~removed[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = removed[starts]  # a span ends with its document
    spans = np.append(0, np.cumsum(first, dtype=np.int64))[offsets]
    ends = offsets - before
    kept = pa.Array.from_buffers(
        pa.large_binary(), len(table), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(body[~removed])]
    )
    n_removed = np.diff(before)
    cut = pa.array(n_removed > 0)
    new = pa.array([k.decode("utf-8", "ignore") for k in kept.filter(cut).to_pylist()], pa.string())
    text = pc.replace_with_mask(table["text"].combine_chunks(), cut, new)
    return pa.table({
        "row": table["row"], "text": text, "kept": kept.cast(pa.binary()),
        "n_bytes": np.diff(offsets), "n_removed": n_removed, "n_spans": np.diff(spans),
    })
