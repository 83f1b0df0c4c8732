"""The tree of conversation prefixes: what conversations share from their first turn on.

1. Conversations, in order of their ids, are cut into shards. A shard indexes every (position, turn) as a
   bitset of its conversations. Depth first, each node's bitset is intersected with the postings of the
   next position; that gives its children, their counts and the conversations that end there.
2. Equal nodes of all shards are merged by the hash of their path.
3. A node is known by its smallest conversation and its depth. The nodes with one smallest conversation
   form a chain, so sums over subtrees take a few joins of chains, however long conversations are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.line_quality import WORD
from fleetpulse.operators.common import materialize

# Conversations and turns of a shard; a shard ends after the conversation that reaches either.
SHARD, SHARD_TURNS = 4096, 1 << 18
ROOT = bytes(16)
NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends array<long>"


def prefix_tree(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root without turns on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first,
    ties by role and text; repeated rows are turns each. Null role or text counts as empty, but a row in
    which all three are null only says that the conversation exists. Rows without ``conv_id`` are left
    out; other columns do not matter. An empty table gives an empty result.

    Returned: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (of the parent; null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_tokens`` (words that a cache of all beginnings saves in the subtree) and ``ends_sha256`` (hash
    of the ids, in order and joined by commas, of conversations that end here). ``shard`` is the number of
    conversations that are indexed together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    real = F.expr("NOT (turn IS NULL AND role IS NULL AND text IS NULL)")
    # Shards follow each other in order of their ids, and so do the members of a node.
    dealt = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"), real.alias("real"))
    ordered = dealt.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    key = F.when(F.col("real"), F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))))
    rows = ordered.select("conv_id", key.alias("key"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    found = materialize(rows.mapInArrow(lambda batches: map(_tree, _shards(batches, shard)), NODE))
    nodes = materialize(
        found.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = materialize(
        nodes.join(children, "node", "left").join(parents, "parent", "left").join(_ends(found), "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )
    hung = _chains(tree).filter("above IS NOT NULL").groupBy(F.col("above").alias("conv_id"), F.col("top").alias("depth")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    # From the end of each chain up to its top.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    n_leaves, saved = (
        F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(below).alias(name)
        for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))
    )
    return tree.join(hung, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", n_leaves, saved, "ends_sha256"
    )


def _chains(tree: DataFrame) -> DataFrame:
    """Per chain its sums over all that hangs below its top, the chain ``above`` and the depth ``top`` it hangs from.

    Each round adds up twice as many generations of chains: a chain passes its sums on to the one that
    is 1, 2, 4 .. steps above.
    """
    hangs = F.col("parent_conv_id") != F.col("conv_id")
    chains = materialize(
        tree.groupBy("conv_id").agg(
            F.max(F.when(hangs, F.col("parent_conv_id"))).alias("above"), (F.min("depth") - 1).alias("top"),
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        ).withColumn("next", F.col("above"))
    )
    while chains.filter("next IS NOT NULL").take(1):
        passed = chains.filter("next IS NOT NULL").groupBy(F.col("next").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        # Chains below the first one are many, and nothing is above it: they need no look-up.
        jumps = chains.filter("next IS NOT NULL").select(F.col("conv_id").alias("next"), F.col("next").alias("after"))
        chains = materialize(
            chains.join(passed, "conv_id", "left").join(jumps, "next", "left").select(
                "conv_id", "above", "top", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.col("after").alias("next"),
            )
        )
    return chains


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[dict[int, list[tuple[bytes, int]]]]:
    """The turns (key, words) of each conversation, shard by shard."""
    shard: dict[int, list[tuple[bytes, int]]] = {}
    turns = 0
    for batch in batches:
        for conv, key, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "words"))):
            if conv not in shard:
                if len(shard) >= most or turns >= SHARD_TURNS:
                    yield shard
                    shard, turns = {}, 0
                shard[conv] = []
            if key is not None:
                shard[conv].append((key, words))
                turns += 1
    if shard:
        yield shard


def _tree(shard: dict[int, list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The nodes of one shard, found by intersecting bitsets of its conversations."""
    ids, texts = list(shard), list(shard.values())
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for n, turns in enumerate(texts):
        ended[len(turns)] |= 1 << n
        for position, (key, _) in enumerate(turns):
            postings[position, key] |= 1 << n
    rows = []
    open_ = [(ROOT, None, 0, (1 << len(ids)) - 1, 0)]
    while open_:
        node, parent, depth, members, words = open_.pop()
        ends = members & ended[depth] if depth in ended else 0
        rows.append((node, parent, depth, ids[_lowest(members)], members.bit_count(), words, [ids[n] for n in _bits(ends)]))
        left = members ^ ends
        while left:
            key, count = texts[_lowest(left)][depth]
            child = left & postings[depth, key]
            open_.append((hashlib.md5(node + key).digest(), node, depth + 1, child, count))
            left ^= child
    names = ["node", "parent", "depth", "conv_id", "n_convs", "words", "ends"]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def _bits(members: int) -> Iterator[int]:
    while members:
        yield _lowest(members)
        members &= members - 1


def _ends(found: DataFrame) -> DataFrame:
    """(node, ends_sha256) of all nodes where conversations end; shards are hashed one after the other."""
    ends = found.filter("size(ends) > 0").select("node", "ends", F.col("ends")[0].alias("first"))
    return ends.repartition("node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(
        _hash_ends, "node binary, ends_sha256 string"
    )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            text = ",".join(map(str, ends)).encode()
            if node == last:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(text)
        yield _hashes(done)
    if digest:
        yield _hashes([(last, digest.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, hashes = zip(*rows) if rows else ((), ())
    return pa.record_batch({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(hashes, pa.string())})
