"""Groups of near-duplicate documents by their word shingles.

1. Every document's set of shingles gets a fast similarity sketch: in round after round each shingle
   falls into a hashed bin, a bin keeps its first and smallest value, and rounds go on until every
   bin is full, so a short text fills all coordinates as a long one does.
2. Documents with equal sets are one text from here on. Texts that agree on a whole band of the
   sketch share a bucket.
3. One text of each bucket is compared with the others, on full sets, and links join components. Where a
   bucket still holds several, one task gets its texts, or two parts of them, and compares those of
   different components: sketches first, then full sets. It returns only links that join two components,
   so no group is expanded into its pairs, and no two texts of a bucket stay apart that a link joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connect
from fleetpulse.llm.words import inside, mix, run_hashes, slices, text_buffer, word_table
from fleetpulse.operators.common import materialize

# 32 bands of 4 coordinates miss a pair of similarity 0.85 once in 10**10 times, one of 0.8 once in 10**7.
BANDS, BAND = 32, 4
BINS = BANDS * BAND
# Rounds in which one text of each bucket is compared with the others, and bytes of text in a part of a bucket.
PIVOTS, PART_BYTES = 2, 4 << 20
# Sketches of similar sets agree less often than the sets by this share once in 10**5 times or less.
SLACK = 0.16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, true for one id of each group.

    Texts are linked when the intersection of their sets of ``words``-word shingles is at least
    ``percent`` hundredths of the union; A to Z count as a to z. A text with fewer words is one
    shingle; one without words, or null, has none and no links. ``component_id`` is the smallest
    ``doc_id`` reachable over links. Rows that share a ``doc_id`` give one row each; a null id is
    linked with nothing and kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = materialize(docs.mapInArrow(
        lambda batches: (_sketch(part, words) for b in batches for part in slices(b)),
        "doc_id long, n_shingles long, text_key binary, signature binary, bands array<long>",
    ))
    known = sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
    texts = materialize(known.groupBy("text_key").agg(F.min("doc_id").alias("text_id")))
    first = known.join(texts.select(F.col("text_id").alias("doc_id"), "text_key"), ["doc_id", "text_key"], "left_semi")
    buckets = first.select(F.col("doc_id").alias("text_id"), "n_shingles", F.explode("bands").alias("bucket")).distinct()
    signatures = first.select(F.col("doc_id").alias("text_id"), "signature").dropDuplicates(["text_id"])
    links = _components(docs, materialize(_shared(buckets)), signatures, words, percent)
    return (
        sketched.select("doc_id", "n_shingles", "text_key")
        .join(texts, "text_key", "left").join(links, "text_id", "left")
        .withColumn("component_id", F.expr("IF(doc_id IS NULL OR n_shingles = 0, doc_id, coalesce(component, text_id))"))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )


def _shared(buckets: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several texts, with their number."""
    return buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "bucket")


def _components(docs: DataFrame, buckets: DataFrame, signatures: DataFrame, words: int, percent: int) -> DataFrame:
    """(text_id, component) of every text that is linked with a smaller id."""
    wanted = buckets.select("text_id").distinct().join(signatures, "text_id")
    bodies = materialize(
        docs.withColumnRenamed("doc_id", "text_id").join(wanted, "text_id").dropDuplicates(["text_id"])
        .withColumn("bytes", F.octet_length("text"))
    )
    alike = f"a <> b AND 100 * least(n_a, n_b) >= {int(percent)} * greatest(n_a, n_b)"
    others = buckets.withColumnsRenamed({"text_id": "b", "n_shingles": "n_b"})
    now, links = buckets, None
    for _ in range(PIVOTS):
        # First the smallest id, the original of most groups of copies; then the smallest outside the main component.
        pivot = now.groupBy("bucket").agg(F.min_by(F.struct(F.col("text_id").alias("a"), F.col("n_shingles").alias("n_a")), "text_id").alias("p"))
        found = _confirm(others.join(pivot.select("bucket", "p.*"), "bucket").filter(alike), bodies, words, percent)
        links = materialize(found if links is None else links.union(found))
        labels = connect(links).select(F.col("node").alias("text_id"), "component")
        own = buckets.filter("size > 2").join(labels, "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
        mixed = own.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("other")).filter("main < other")
        mixed = materialize(own.join(mixed.select("bucket", "main"), "bucket"))
        if not mixed.take(1):
            return labels
        now = mixed.filter("component <> main")
    part = F.pmod(F.xxhash64("text_id"), F.col("parts"))
    cells = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda q: F.struct(F.least("part", q).alias("i"), F.greatest("part", q).alias("j"))))
    rows = mixed.select("bucket", "text_id", "component").join(bodies, "text_id")
    parts = mixed.join(bodies.select("text_id", "bytes"), "text_id").groupBy("bucket").agg(F.ceil((F.sum("bytes") + 1) / PART_BYTES).alias("parts"))
    dealt = rows.join(parts, "bucket").withColumn("part", part).withColumn("cell", cells)
    joined = dealt.select("bucket", "cell", "part", "text_id", "component", "signature", "text").groupBy("bucket", "cell").applyInArrow(
        lambda table: _joining_links(table, words, percent), "a long, b long"
    )
    return connect(links.union(joined)).select(F.col("node").alias("text_id"), "component")


def _joining_links(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between texts of different components that are enough to join all components with a link.

    Of two different parts, only pairs with one text of each are compared.
    """
    n = len(table)
    ids, component, part = (table[c].to_numpy().copy() for c in ("text_id", "component", "part"))
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(n, BINS)
    owner, keys = _shingles(table["text"], words)
    count = np.bincount(owner, minlength=n)
    first = np.append(0, np.cumsum(count))
    across, least, links = part.min() < part.max(), BINS * (percent / 100 - SLACK), []
    for a in range(n - 1):
        open_ = (component[a + 1 :] != component[a]) & (100 * np.minimum(count[a + 1 :], count[a]) >= percent * np.maximum(count[a + 1 :], count[a]))
        if across:
            open_ &= part[a + 1 :] != part[a]
        near = np.flatnonzero(open_) + a + 1
        near = near[(signatures[near] == signatures[a]).sum(axis=1) >= least]
        if not len(near):
            continue
        own = keys[first[a] : first[a + 1]]
        places = np.repeat(first[near] - np.append(0, np.cumsum(count[near])[:-1]), count[near]) + np.arange(count[near].sum())
        place = np.minimum(np.searchsorted(own, keys[places]), len(own) - 1)
        both = np.bincount(np.repeat(np.arange(len(near)), count[near]), own[place] == keys[places], len(near)).astype(np.int64)
        for b in near[100 * both >= percent * (count[near] + count[a] - both)]:
            if component[b] != component[a]:
                links.append((ids[a], ids[b]))
                component[component == component[b]] = component[a]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _confirm(pairs: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose full sets of shingles are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    texts = pairs.join(bodies.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        bodies.select(F.col("text_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return texts.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: (_similar(part, words, percent) for b in batches for part in slices(b)), "a long, b long"
    )


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as ascending (text, hash)."""
    body, offsets = text_buffer(texts)
    _, _, hashes, first = word_table(_LOWER[body], offsets)
    count = np.diff(first)
    keys, fits = run_hashes(hashes, words), inside(first, words)
    keys, owner = [keys[fits]], [np.repeat(np.arange(len(count)), np.maximum(count - words + 1, 0))]
    for size in range(1, words):  # a text of fewer words is one shingle
        short = np.flatnonzero(count == size)
        owner.append(short)
        keys.append(run_hashes(hashes, size)[first[short]] + np.uint64(size) if len(short) else np.empty(0, np.uint64))
    owner, keys = np.concatenate(owner), np.concatenate(keys)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], keys[new]


def _similar(batch: pa.RecordBatch, words: int, percent: int) -> pa.RecordBatch:
    (own_a, keys_a), (own_b, keys_b) = (_shingles(batch[c], words) for c in ("text_a", "text_b"))
    owner, keys = np.concatenate([own_a, own_b]), np.concatenate([keys_a, keys_b])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    both = np.bincount(owner[1:][(keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])], minlength=len(batch))
    union = np.bincount(owner, minlength=len(batch)) - both
    return batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))


def _sketch(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    owner, keys = _shingles(batch["text"], words)
    n = len(batch)
    count = np.bincount(owner, minlength=n)
    sums = np.zeros((n, 2), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        firsts = (np.cumsum(count) - count)[some]
        sums[some, 0] = np.add.reduceat(mix(keys), firsts)
        sums[some, 1] = np.bitwise_xor.reduceat(mix(keys + np.uint64(0x632BE59BD9B4E019)), firsts)
    sketch = similarity_sketch(owner, keys, n)
    signature = sketch.view(np.uint8).reshape(n, BINS, 8)[:, :, 0]  # the lowest byte of each value
    coordinates = sketch.reshape(n * BANDS, BAND)
    bands = mix(run_hashes(coordinates.ravel(), BAND)[::BAND] + np.tile(np.arange(BANDS, dtype=np.uint64), n)) if n else coordinates
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
    return pa.record_batch({
        "doc_id": batch["doc_id"], "n_shingles": count.astype(np.int64),
        "text_key": pa.array([r.tobytes() for r in sums], pa.binary()),
        "signature": pa.array([r.tobytes() for r in signature], pa.binary()),
        "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()[: n * BANDS])),
    })


def similarity_sketch(owner: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Fast similarity sketches of ``n`` sets given as (owner, key): one row of ``BINS`` values each.

    In each of the first ``BINS`` rounds a key falls into a hashed bin; in each later one all keys
    fall into the same bin, so that every set that is not empty fills all bins. A bin keeps the
    smallest value of the first round that reached it.
    """
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(n * BINS, full)
    for turn in range(2 * BINS):
        if not len(keys):
            break
        values = mix(keys + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        bins = (values >> np.uint64(57)).astype(np.int64) if turn < BINS else turn - BINS
        values = np.uint64(turn) << np.uint64(48) | (values & np.uint64((1 << 48) - 1))
        np.minimum.at(sketch, owner * BINS + bins, values)
        left = (sketch.reshape(n, BINS) == full).any(axis=1)[owner]
        owner, keys = owner[left], keys[left]
    return sketch.reshape(n, BINS)
