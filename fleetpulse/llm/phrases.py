"""Collocations: phrases whose words occur together more often than their parts would by chance.

1. Prefix polynomials over blocks of text give every run of words a fingerprint (Rabin-Karp). Blocks
   tell each other which fingerprints are frequent (see ``blocks``); most runs are rare and end here.
2. For the others the full fingerprint, its count and a pointer to a block that holds it are aggregated. A
   second, independent fingerprint shows where different phrases share one; these few are counted by their text.
3. The frequent phrases alone are read from the texts, each in the block that its pointer names.

Counts are kept apart by language. All that follows works on frequent phrases only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm import blocks
from fleetpulse.llm.words import inside, mix, run_hashes, text_buffer, word_table
from fleetpulse.operators.common import materialize

# Sorted keys, their proofs and running counts; single rows would take twice the room.
FINGERPRINTS = "bucket long, block long, keys binary, proofs binary, counts binary"
PHRASE = "lang string, phrase string, n long, key long, shared boolean"
# Parts in which the phrases of a language are ranked before they meet.
PARTS = 64

_LOW = np.uint64((1 << 30) - 1)
_MARK_BITS = 23
_MARK = np.uint64((1 << _MARK_BITS) - 1)

# Bytes as they count: A to Z as a to z, and all that ends a piece of text as a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10
# Other bytes in their place for the second fingerprint; white space stays.
_OTHER = np.arange(256, dtype=np.uint8)
_OTHER[33:] = np.random.default_rng(11).permutation(np.arange(33, 256, dtype=np.uint8))


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """(lang, phrase, words, n): all phrases of 1 to ``longest`` words that occur ``least`` times in texts of a language.

    ``docs`` has ``doc_id``, ``lang`` and ``text``. Words are parted by blanks and tabs, phrases do not
    cross ``.,;:!?`` or line ends, A to Z count as a to z. The phrase without words counts all words of its
    language. Null ``lang`` is ``und``; null and empty texts have no words. Repeated rows count each; null
    ids and other columns do not matter. An empty table gives an empty result. ``bits`` is the length of
    the first fingerprint.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    dealt, n = blocks.deal(docs.select(lang, "text", "doc_id"), F.xxhash64("doc_id"), F.col("text"))
    grouped = dealt.groupBy("block")
    sent = grouped.applyInArrow(lambda t: _send_runs(t, longest, least, bits, n), blocks.MESSAGE)
    common = blocks.answer(sent, lambda _, data: _frequent(data, least))
    found = grouped.cogroup(common.groupBy("block")).applyInArrow(lambda t, a: _fingerprints(t, a, longest, bits, n), FINGERPRINTS)
    counted = found.groupBy("bucket").applyInArrow(lambda t: _count(t, least), "block long, key long, n long, shared boolean")
    read = materialize(
        grouped.cogroup(counted.groupBy("block")).applyInArrow(lambda t, c: _read(t, c, longest, bits), PHRASE)
    )
    frequent, shared = read.filter("NOT shared").select("lang", "phrase", "n"), read.filter("shared").select("key")
    if shared.take(1):
        spelled = grouped.applyInArrow(lambda t: _spelled(t, longest, bits), "lang string, phrase string, key long")
        again = spelled.join(shared, "key", "left_semi").groupBy("lang", "phrase").agg(F.count("*").alias("n"))
        frequent = frequent.union(again.filter(F.col("n") >= least))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return frequent.select("lang", "phrase", words.alias("words"), "n")


def _runs(table: pa.Table, longest: int, bits: int, proved: bool = False) -> tuple[np.ndarray, ...]:
    """Key, proof, text, start and end of every run of words inside a piece of text, and of no words once per word.

    Unless ``proved``, keys stand in for the proofs.
    """
    body, offsets = text_buffer(table["text"])
    body = _PLAIN[body]
    starts, ends, hashes, first = word_table(body, offsets)
    proofs = word_table(_OTHER[body], offsets)[2] if proved else None
    langs = table["row"].combine_chunks().field("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8]) for x in langs.dictionary.to_pylist()], np.uint64)
    seeds = seeds[np.asarray(langs.indices)] if len(seeds) else seeds
    owner = np.repeat(np.arange(len(table)), np.diff(first))
    piece = np.cumsum(body == 10)[starts] if len(starts) else starts
    found = [(seeds[owner], seeds[owner], owner, starts, starts)]
    for size in range(1, longest + 1):
        n = max(0, len(starts) - size + 1)
        fits = np.flatnonzero(inside(first, size) & (piece[:n] == piece[size - 1 :][:n]))
        seed = seeds[owner[fits]] + np.uint64(size)
        key = mix(run_hashes(hashes, size)[fits] + seed)
        proof = mix(run_hashes(proofs, size)[fits] ^ seed) if proved else key
        found.append((key, proof, owner[fits], starts[fits], ends[fits + size - 1]))
    keys, *rest = (np.concatenate(c) for c in zip(*found))
    return keys & np.uint64((1 << bits) - 1), *rest


def _short(keys: np.ndarray, n: int) -> np.ndarray:
    """Bucket and lower bits of each key."""
    return blocks.split_buckets(keys, n) << np.uint64(30) | keys & _LOW


def _send_runs(table: pa.Table, longest: int, least: int, bits: int, n: int) -> pa.Table:
    """To each bucket the runs of a block, each as often as it occurs, up to ``least`` times."""
    keys = np.sort(_short(_runs(table, longest, bits)[0], n))
    if len(keys) > least:
        keys = keys[np.append(np.ones(least, dtype=bool), keys[least:] != keys[:-least])]
    values, block = (keys & _LOW).astype(np.uint32), table["block"][0].as_py()
    return blocks.messages([(k, block, blocks.pack(values[s])) for k, s in blocks.by_bucket(keys >> np.uint64(30), n)])


def _frequent(data: list[bytes], least: int) -> list[bytes | None]:
    """The runs of each sender that all senders together have ``least`` times."""
    sets = [blocks.unpack(d, np.uint32) for d in data]
    values = np.sort(np.concatenate(sets))
    first, last = values[: max(0, len(values) - least + 1)], values[least - 1 :]
    frequent = _distinct(first[first == last])
    own = [s[_among(s, frequent)] for s in map(_distinct, sets)]
    return [blocks.pack(s) if len(s) else None for s in own]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Ascending values, each once."""
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among ``known``, which ascend."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _fingerprints(table: pa.Table, answers: pa.Table, longest: int, bits: int, n: int) -> pa.Table:
    """To each bucket the frequent fingerprints of a block with their counts."""
    keys, proofs = np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(table) and len(answers):
        keys, proofs, *_ = _runs(table, longest, bits, proved=True)
        found = np.concatenate([
            np.uint64(k << 30) | blocks.unpack(d, np.uint32).astype(np.uint64)
            for k, d in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist())
        ])
        # A table of lower bits rules most runs out before the rest are looked up.
        short, marks = _short(keys, n), np.zeros(1 << _MARK_BITS, dtype=bool)
        marks[found & _MARK] = True
        kept = np.flatnonzero(marks[short & _MARK])
        kept = kept[_among(short[kept], np.sort(found))]
        keys, proofs = keys[kept], proofs[kept]
        order = np.argsort(keys)
        if np.any((keys[order[1:]] == keys[order[:-1]]) & (proofs[order[1:]] != proofs[order[:-1]])):
            order = np.lexsort((proofs, keys))
        keys, proofs = keys[order], proofs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (proofs[1:] != proofs[:-1])
    firsts = np.flatnonzero(new)
    counts, keys = np.diff(np.append(firsts, len(keys))).astype(np.uint64), keys[firsts]
    proofs = (proofs[firsts] >> np.uint64(32)).astype(np.uint32)
    rows = [
        (k, blocks.pack(keys[s]), proofs[s].tobytes(), blocks.pack(np.cumsum(counts[s], dtype=np.uint64)))
        for k, s in blocks.by_bucket(blocks.split_buckets(keys, n), n)
    ]
    bucket, *data = zip(*rows) if rows else [()] * 4
    block = [table["block"][0].as_py()] * len(rows) if rows else []
    return pa.table(
        [pa.array(bucket, pa.int64()), pa.array(block, pa.int64()), *[pa.array(d, pa.binary()) for d in data]],
        ["bucket", "block", "keys", "proofs", "counts"],
    )


def _count(table: pa.Table, least: int) -> pa.Table:
    """The fingerprints that occur often enough, or that different phrases share, each with one of the blocks that hold it."""
    sets = [blocks.unpack(d, np.uint64) for d in table["keys"].to_pylist()]
    keys, block = np.concatenate(sets), np.repeat(np.asarray(table["block"]), [len(s) for s in sets])
    proofs = np.frombuffer(b"".join(table["proofs"].to_pylist()), np.uint32)
    counts = np.concatenate([np.diff(blocks.unpack(d, np.uint64), prepend=np.uint64(0)) for d in table["counts"].to_pylist()])
    # A different block comes first for each key, so that no block has to read them all.
    order = np.lexsort((mix(keys ^ mix(block.view(np.uint64))), keys))
    keys, proofs = keys[order], proofs[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    total = np.add.reduceat(counts[order], firsts).astype(np.int64)
    shared = np.minimum.reduceat(proofs, firsts) != np.maximum.reduceat(proofs, firsts)
    kept = shared | (total >= least)
    firsts = firsts[kept]
    return pa.table({"block": block[order][firsts], "key": keys[firsts].view(np.int64), "n": total[kept], "shared": shared[kept]})


def _read(table: pa.Table, counted: pa.Table, longest: int, bits: int) -> pa.Table:
    """The counted phrases of a block, each read where it occurs first."""
    if not len(counted):
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.table([pa.array([], t) for t in types], ["lang", "phrase", "n", "key", "shared"])
    keys, _, own, starts, ends = _runs(table, longest, bits)
    counted = counted.take(np.argsort(np.asarray(counted["key"]).view(np.uint64)))
    wanted = np.asarray(counted["key"]).view(np.uint64)
    near = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
    hits = np.flatnonzero(wanted[near] == keys)
    _, firsts = np.unique(near[hits], return_index=True)
    at = hits[firsts]
    read = _phrases(table, keys[at], own[at], starts[at], ends[at])
    return pa.table({"lang": read["lang"], "phrase": read["phrase"], "n": counted["n"], "key": read["key"], "shared": counted["shared"]})


def _spelled(table: pa.Table, longest: int, bits: int) -> pa.Table:
    """The text and key of every run of words."""
    keys, _, own, starts, ends = _runs(table, longest, bits)
    return _phrases(table, keys, own, starts, ends)


def _phrases(table: pa.Table, keys: np.ndarray, own: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Language, text with single blanks, and key of chosen runs."""
    body = _PLAIN[text_buffer(table["text"])[0]].tobytes()
    langs = table["row"].combine_chunks().field("lang")
    phrases = [b" ".join(body[a:b].split()).decode() for a, b in zip(starts.tolist(), ends.tolist())]
    return pa.table({"lang": langs.take(pa.array(own)), "phrase": pa.array(phrases, pa.string()), "key": keys.view(np.int64)})


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, bits: int = 64) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of 2 to ``longest`` words that occur ``least`` times or more.

    A phrase occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times, and its score is a
    million times a * a / (l * r), rounded down; the cut with the lowest score counts, the first one on
    a tie. ``n`` is the number of words in the language. A phrase inside a longer one that makes up
    ``cover`` hundredths of its occurrences is left out. Odd rows: see ``count_phrases``.
    """
    known = materialize(count_phrases(docs, longest, least, bits))
    parts = known.filter("words > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    long = known.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = long.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " ").alias("right"),
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Whole decimals: products pass 64 bits.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]), wide["l"] * wide["r"])
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    inner = long.filter("words > 2").select(
        "lang", F.col("a").alias("longer"), words.alias("w"), "words", F.explode(F.expr("sequence(2, words - 1)")).alias("length")
    ).select("*", F.explode(F.expr("sequence(1, words - length + 1)")).alias("start"))
    inner = inner.select("lang", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("phrase"), "longer")
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    totals = known.filter("words = 0").select("lang", F.col("n").alias("n"))
    return (
        worst.join(covered, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {int(cover)} * a")
        .join(totals, "lang").select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
    )


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """``scored`` with ``rank``: the first ``most`` phrases of each language by score, then ``a``, then the phrase itself."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no language meets in one task as a whole.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= most)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)
