"""Removal of repeated bytes and passages against plain counting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_repeated_passages
from fleetpulse.llm.repeated_bytes import (
    _segments, _send_grams, _send_segments, _shared_grams, _unpack_segments, remove_repeated_bytes,
)
from fleetpulse.llm.repeated_words import remove_repeated_passages
from fleetpulse.llm.suffix_order import rank_windows
from fleetpulse.llm.words import STEP, text_buffer


def key(row):
    return tuple((x is None, x) for x in row)


@pytest.mark.parametrize("options", [{}, {"crowd": 100}])
def test_repeated_bytes_match_plain_search(odd_docs, options):
    rank = lambda r: 10**9 if r.doc_id is None else r.doc_id
    rows, owner = odd_docs.collect(), {}
    for r in sorted(rows, key=rank):
        body = (r.text or "").encode()
        for i in range(len(body) - 49):
            owner.setdefault(body[i : i + 50], rank(r))
    want = []
    for r in rows:
        body = (r.text or "").encode()
        cut = bytearray(len(body))
        for i in range(len(body) - 49):
            if owner[body[i : i + 50]] < rank(r):
                cut[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(body, cut) if not c)
        spans = len(re.findall(b"\1+", bytes(cut)))
        want.append((r.doc_id, r.row, kept, len(body), sum(cut), spans))
    got = remove_repeated_bytes(odd_docs, **options).select("doc_id", "row", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert sum(w[4] for w in want) > 500


def test_documents_with_words_left_stay_in_any_script(spark):
    # Made up for the test: a passage that all documents share, alone and before other words.
    shared = "Эта строка стоит в начале каждого документа и повторяется. "
    rows = [(1, shared), (2, shared + "Остаток"), (3, shared + "余下"), (4, shared + "..."), (5, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_passages(spark, docs, "").collect()} == {1, 2, 3}


def test_segments_do_not_depend_on_the_order_of_rows():
    # Made up for the test: rules and noise, together longer than one step of hashing.
    noise = np.random.default_rng(3).integers(97, 123, (3, 300_000), dtype=np.uint8)
    texts = ["=" * (STEP + 5000), "-+" * 200_000, *[n.tobytes().decode() for n in noise]]

    def found(texts):
        starts, ends, keys, contents = _segments(*text_buffer(pa.array(texts)), 50)
        return sorted(zip((ends - starts).tolist(), keys.tolist(), contents.tolist()))

    want = found(texts)
    assert want == found(texts[::-1]) == found(texts[2:] + texts[:2]) == sorted(x for t in texts for x in found([t]))
    assert want[-1][0] == STEP + 5000 - 49


def test_a_common_phrase_does_not_fill_a_bucket():
    # Made up for the test: one phrase in sentences that differ.
    noise = np.random.default_rng(5).integers(97, 123, (4000, 60), dtype=np.uint8)
    texts = [f"{x[:30].tobytes().decode()} as everybody knows by now, {x[30:].tobytes().decode()}" for x in noise]
    table = pa.table({"block": [0] * len(texts), "id": range(len(texts)), "text": texts})

    def largest(most):
        sent = _send_grams(table, 50, 64)
        shared = sent.set_column(2, "data", pa.array(_shared_grams([d], most)[0] for d in sent["data"].to_pylist()))
        segments = _send_segments(table, shared.filter(shared["data"].is_valid()), 50, 64)
        return max(int((_unpack_segments(d)[0] - 49).sum()) for d in segments["data"].to_pylist())

    assert largest(10**9) > 20_000 > 5_000 > largest(100)


def test_repeated_passages_match_plain_counts(odd_docs):
    rows = [(r.doc_id, r.row, None if r.text is None else r.text.split()) for r in odd_docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, _, w in rows for i in range(len(w or []) - 34))
    want = []
    for doc, row, words in rows:
        cut = [False] * len(words or [])
        for i in range(len(cut) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                cut[i : i + 35] = [True] * 35
        text = None if words is None else " ".join(w for w, c in zip(words, cut) if not c)
        want.append((doc, row, text, len(cut), sum(cut)))
    got = remove_repeated_passages(odd_docs).select("doc_id", "row", "text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0


def test_suffix_order_is_byte_order():
    body = np.frombuffer(b"abracadabra_" * 9 + b"abracadabra-" * 9 + bytes(60), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(body, 40)
    order, firsts = rank_windows(windows)
    ranked = [windows[i].tobytes() for i in order]
    assert ranked == sorted(ranked)
    assert [ranked[i] for i in firsts] == sorted(set(ranked))
