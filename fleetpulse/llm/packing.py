"""Packing of tokenized documents into training sequences by bounded-space online packing.

Each partition keeps a fixed number of open windows. What is left of a document after its full
windows goes to the open window where it fits best. Where none fits, the fullest is topped up with the
start of the document and closed. The windows still open at the end of the partitions are merged.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import SPACE, slices, text_buffer
from fleetpulse.operators.common import materialize

OPEN_WINDOWS = 16
# Partitions whose open windows are merged in one task.
MERGED = 256
# Distinct pieces of text whose ids a worker keeps before it starts anew; bounds its memory.
KNOWN = 1_000_000
# Bytes of text tokenized at a time; what a tokenizer notes of a text meanwhile is many times as large.
TOKENIZED = 1 << 16
PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, left_open boolean"
)


class Encoder:
    """The ids of texts as 32-bit numbers; each distinct word is tokenized once and kept in a compact table.

    Texts are cut before all white space that follows other characters. No token of a byte-level vocabulary crosses
    such a place, so a piece has the same ids wherever it stands.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A token of a byte-level vocabulary has a character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self._forget()

    def _forget(self) -> None:
        # Piece k of the table has the ids from firsts[k] to firsts[k + 1].
        self.known, self.ids, self.firsts = pa.array([], pa.large_binary()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, null as empty."""
        body, offsets = text_buffer(texts)
        starts = _piece_starts(body, offsets)
        pieces = _binary(body, np.append(starts, len(body))).dictionary_encode()
        place = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, ends = _runs(self.ids, self.firsts[place], self.firsts[place + 1])
        raw, ends = ids.tobytes(), (4 * np.append(0, ends)[np.searchsorted(starts, offsets)]).tolist()
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        for k, whole in enumerate(special.tolist()):
            yield self._each([texts[k].as_py()])[0].tobytes() if whole else raw[ends[k] : ends[k + 1]]

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the table has each of some distinct pieces; new ones are added."""
        if len(self.known) + len(pieces) > KNOWN:
            self._forget()
        found = pc.index_in(pieces, self.known)
        new = pieces.filter(found.is_null())
        ids, counts = self._tokenized(new)
        place = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, ids])
        self.firsts = np.append(self.firsts, self.firsts[-1] + np.cumsum(counts))
        return place

    def _tokenized(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and their number for each piece."""
        body, offsets = text_buffer(pieces)
        if not len(body):
            return np.empty(0, np.uint32), np.zeros(len(pieces), np.int64)
        # Pieces from within texts start with white space and end without: as one text they keep their ids.
        inner = SPACE[body[offsets[:-1]]] & ~_after_space(body, offsets[1:])
        joined, ends = text_buffer(pieces.filter(pa.array(inner)))
        borders = np.unique(np.append(ends[np.searchsorted(ends, np.arange(0, len(joined), TOKENIZED))], len(joined)))
        texts = (joined[a:b].tobytes().decode() for a, b in pairwise(borders.tolist()))
        ids = np.concatenate([np.empty(0, np.uint32), *(self._each([t])[0] for t in texts)])
        reached = np.append(0, np.cumsum(self.bytes[ids]))
        cuts = np.minimum(np.searchsorted(reached, ends), len(ids))
        if (reached[cuts] != ends).any():  # not a byte-level vocabulary
            inner[:] = False
        single = iter(self._each([p.decode() for p in pieces.filter(pa.array(~inner)).to_pylist()]))
        if inner.all():
            return ids, np.diff(cuts)
        inside = iter(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        parts = [ids[slice(*next(inside))] if i else next(single) for i in inner.tolist()]
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _after_space(body: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether white space may end just before each place; some other signs beyond ASCII count too."""
    one, two, three = (np.where(places >= k, body[np.maximum(places - k, 0)], 0) for k in (1, 2, 3))
    return SPACE[one] | ((one >= 128) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3) & np.isin(two, (0x80, 0x81, 0x9A)))))


def _piece_starts(body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of each piece; every text that is not empty starts one."""
    places = np.flatnonzero(SPACE[body])
    first = np.zeros(len(body), bool)
    first[places[~_after_space(body, places)]] = True
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


def _binary(body: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body)])


def _runs(values: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values from each first place to its end in a row, and where each run ends there."""
    counts = ends - firsts
    reached = np.cumsum(counts)
    total = int(reached[-1]) if len(reached) else 0
    return values[np.repeat(firsts - reached + counts, counts) + np.arange(total)], reached


@functools.cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class Windows:
    """The open windows of one partition; places documents and returns the pieces of closed windows."""

    def __init__(self, size: int, first_id: int, count: int = OPEN_WINDOWS):
        self.size, self.next_id = size, first_id
        self.open = [self._new() for _ in range(count)]

    def _new(self) -> list:
        self.next_id += 1
        return [0, self.next_id - 1, []]  # tokens used, sequence id, pieces

    def _put(self, window: list, doc: int | None, ids: bytes, start: int, length: int) -> None:
        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
        window[2].append((doc, start, length, crc, len(ids) // 4, window[1], window[0]))
        window[0] += length

    def place(self, doc: int | None, ids: bytes) -> list[tuple]:
        closed, start, total = [], 0, len(ids) // 4
        while total - start >= self.size:
            window = self._new()
            self._put(window, doc, ids, start, self.size)
            closed += window[2]
            start += self.size
        if start < total:
            fullest = max(self.open, key=lambda w: w[0])
            fitting = [w for w in self.open if w[0] + total - start <= self.size]
            if not fitting:
                length = self.size - fullest[0]
                self._put(fullest, doc, ids, start, length)
                start += length
                fitting = [self._new()]
                self.open[self.open.index(fullest)] = fitting[0]
                closed += fullest[2]
            best = max(fitting, key=lambda w: w[0])
            self._put(best, doc, ids, start, total - start)
            if best[0] == self.size:
                self.open[self.open.index(best)] = self._new()
                closed += best[2]
        return closed


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is the ids of its whole text and ``end_id``; null and empty text give ``end_id`` alone.
    Each id lies in one piece, ``start`` ids into its document and ``offset`` into its sequence of at
    most ``size`` ids. ``tokenizer`` is the path of a tokenizer file that every worker can read, by
    default ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    Repeated rows are packed each; null ids stay null. An empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        windows = Windows(size, TaskContext.get().partitionId() << 36)
        for batch in (part for b in batches for part in slices(b)):
            pieces = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                pieces += windows.place(doc, ids + end)
            yield _batch(pieces, False)
        yield _batch([p for w in windows.open for p in w[2]], True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack(batches)
        # Workers outlive their tasks: what the texts took is free for the steps that follow.
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Written once, so that closed and open windows always come from the same run.
    pieces = materialize(rows.mapInArrow(run, PIECE))
    open_ = pieces.filter("left_open")
    used = open_.groupBy("sequence_id").agg(F.sum("length").alias("used"))
    merged = used.groupBy(F.expr(f"shiftright(sequence_id, 36) DIV {MERGED}")).applyInPandas(
        lambda group: _merge(group, size), "sequence_id long, new_id long, shift long"
    )
    moved = open_.join(merged, "sequence_id").withColumns(
        {"sequence_id": F.col("new_id"), "offset": F.col("offset") + F.col("shift")}
    )
    return pieces.filter("NOT left_open").drop("left_open").unionByName(moved.drop("new_id", "shift", "left_open"))


def _batch(pieces: list[tuple], left_open: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*pieces)) or [()] * len(names)
    arrays = [pa.array(c, pa.int64()) for c in columns]
    return pa.record_batch([*arrays, pa.array([left_open] * len(pieces), pa.bool_())], [*names, "left_open"])


def _merge(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """New sequence and place of each open window: largest first, each where it fits best."""
    sequences, moves = [], []
    for window, used in group.sort_values(["used", "sequence_id"], ascending=False)[["sequence_id", "used"]].itertuples(index=False):
        fitting = [s for s in sequences if s[0] + used <= size]
        if not fitting:
            fitting = [[0, window]]
            sequences += fitting
        best = max(fitting, key=lambda s: s[0])
        moves.append((window, best[1], best[0]))
        best[0] += used
        if best[0] == size:
            sequences.remove(best)
    return pd.DataFrame(moves, columns=["sequence_id", "new_id", "shift"])
