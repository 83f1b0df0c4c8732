"""Lengths of texts in word pieces, by a linear longest-match automaton.

Greedy segmentation takes the longest vocabulary entry at each place. The vocabulary becomes a trie
whose nodes have failure links: where the text leaves the trie, the link leads to the node of what is
left after the longest matches, and a precomputed count says how many pieces were popped on the way.
Each byte is read once, and no piece is ever built.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.chunks import ChunkCache


class PieceCounter:
    """Counts the pieces of greedy longest-match segmentation; a byte outside the vocabulary is one piece."""

    def __init__(self, vocabulary: set[bytes]):
        vocabulary = {p for p in vocabulary if p} | {bytes([b]) for b in range(256)}
        children: list[dict[int, int]] = [{}]
        ends = [False]
        parents = [(0, 0)]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                    parents.append((node, byte))
                node = children[node][byte]
            ends[node] = True
        self.children, self.link, self.popped = children, [0] * len(children), [0] * len(children)
        level = list(children[0].values())
        while level:  # breadth first: links lead to shorter strings
            for node in level:
                if ends[node]:
                    self.popped[node] = 1
                    continue
                parent, byte = parents[node]
                at, count = self.link[parent], self.popped[parent]
                while byte not in children[at]:
                    count += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = children[at][byte], count
            level = [c for node in level for c in children[node].values()]

    def count(self, text: str) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for byte in text.encode():
            while byte not in children[node]:
                total += popped[node]
                node = link[node]
            node = children[node][byte]
        while node:
            total += popped[node]
            node = link[node]
        return total


def byte_vocabulary(path: str) -> set[bytes]:
    """The entries of a byte-level tokenizer file as bytes."""
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves in such files, the others for characters from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    return {bytes(letters[c] for c in entry) for entry in entries if all(c in letters for c in entry)}


@functools.cache
def _counter(path: str) -> ChunkCache:
    return ChunkCache(PieceCounter(byte_vocabulary(path)).count)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the word pieces of each whole text.

    ``vocabulary`` is the path of a byte-level tokenizer file that every worker can read; the default
    is ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names. Null
    and empty text have 0 pieces. An input column ``n_tokens`` is replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = [c for c in docs.columns if c != "n_tokens"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            counts = [sum(counter.all(t)) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.record_batch({"row": batch["row"], "n_tokens": pa.array(counts, pa.int64())})

    counted = rows.mapInArrow(run, StructType([rows.schema["row"]]).add("n_tokens", "long"))
    return counted.select(*[F.col(f"row.`{c}`").alias(c) for c in own], "n_tokens")
