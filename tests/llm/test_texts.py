"""Counting, labelling, cleaning, mixing and packing of small documents."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.languages import learn_dictionaries, predict_language, texts_to_learn
from fleetpulse.llm.line_quality import clean_lines
from fleetpulse.llm import packing
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.source_mix import draw, mix_sources
from fleetpulse.llm.token_counts import PieceCounter, count_tokens
from fleetpulse.llm.toxicity import FEATURES, SAMPLE, WordFeatures, fit_chain, labelled_sample, predict_chain

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def greedy(body: bytes, pieces: set[bytes]) -> int:
    count = at = 0
    while at < len(body):
        at += max((n for n in range(1, 12) if body[at : at + n] in pieces), default=1)
        count += 1
    return count


def test_pieces_match_greedy_search():
    pieces = {b"a", b"ab", b"abcd", b"bc", b"cde", b"dd", b"abcab"}
    counter = PieceCounter(pieces)
    for n in range(3000):
        text = np.base_repr(n * 7919, 5).translate(str.maketrans("01234", "abcde"))
        assert counter.count(text) == greedy(text.encode(), pieces), text


def test_token_counts_keep_rows_and_columns(odd_docs):
    got = count_tokens(odd_docs.withColumnRenamed("source", "n_tokens"))
    assert got.columns == ["doc_id", "text", "row", "n_tokens"]
    counts = {r.text: r.n_tokens for r in got.collect()}
    assert counts[None] == counts[""] == 0 and counts["a b"] == 2 and got.count() == odd_docs.count()


def test_packing_is_an_exact_cut_of_all_ids(odd_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    # Made up for the test: the name of a special token inside a text, and white space of all kinds.
    extra = [(900, "a <|endoftext|> b"), (901, " a\n b \n\nc\td  e\u00a0f \n"), (902, "c\n c c\n\n c")]
    docs = odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.union(docs.sparkSession.createDataFrame(extra, docs.schema))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, size=128).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert docs.filter("text LIKE '%<|endoftext|>%'").count() == 1
    for r in docs.collect():
        ids, at = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(pieces[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("known", [1_000_000, 20])
@pytest.mark.parametrize("byte_level", [True, False])
def test_ids_of_pieces_are_those_of_whole_texts(monkeypatch, known, byte_level):
    monkeypatch.setattr(packing, "KNOWN", known)
    # Made up for the test: all kinds of white space and signs that share bytes with it, in random order.
    signs = [" ", " ", " ", "\n", "\n", "\t", "\r\n", "\u0085", "\u00a0", "\u2003", "\u2028", "\u3000", "\x1c", "à", "…", "”", "、", "a", "The", "'s", "12", ".", "<|endoftext|>"]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(signs[: len(signs) - (n % 9 > 0)], n % 23)) for n in range(3000)] + [None]
    encoder = packing.Encoder(VOCABULARY)
    encoder.bytes += not byte_level
    for part in (texts[:1500], texts[1500:], [None, ""], []):
        want = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in part]
        assert list(encoder.encode(pa.array(part, pa.string()))) == want


def test_known_pieces_are_not_tokenized_again(monkeypatch):
    encoder = packing.Encoder(VOCABULARY)
    first = list(encoder.encode(pa.array(["One line.\nThe next.", "The last  line.\n"])))
    tokenized = []
    each = encoder._each
    monkeypatch.setattr(encoder, "_each", lambda texts: tokenized.extend(texts) or each(texts))
    assert list(encoder.encode(pa.array(["The last  line.\n", "One line.\nThe next."]))) == first[::-1]
    assert not any(tokenized)


def test_large_texts_are_tokenized_in_small_parts(monkeypatch):
    encoder = packing.Encoder(VOCABULARY)
    text = " ".join(f"word{n}\n{n * 7919}" for n in range(20_000))
    want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    sizes = []
    each = encoder._each
    monkeypatch.setattr(encoder, "_each", lambda texts: sizes.append(sum(map(len, texts))) or each(texts))
    assert list(encoder.encode(pa.array([text]))) == [want]
    assert sum(sizes) > 200_000 and max(sizes) < 70_000


def test_languages_of_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    dictionaries = learn_dictionaries(docs.filter("doc_id % 4 <> 2"))
    rows = predict_language(docs.filter("doc_id % 4 = 2 AND lang IS NOT NULL"), dictionaries).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.93 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in predict_language(odd, dictionaries).collect()} == {("und", 0.0, False)}
    assert predict_language(odd, {}).filter("lang_pred <> 'und'").count() == 0


def test_texts_to_learn_are_found_without_moving_the_others(spark):
    # Made up for the test: repeated rows, one text in two languages, and rows without language or letters.
    rows = [("aa", "tok bir"), ("aa", "tok bir"), ("bb", "tok bir"), (None, "sa"), ("aa", None), ("aa", ""), ("bb", "12")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for a table of any size
    try:
        texts = texts_to_learn(docs)
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.lang, r.text) for r in texts.collect()) == [("aa", "tok bir"), ("bb", "tok bir")]
    finally:
        spark.conf.set(limit, before)


def test_languages_are_learned_from_whole_texts(spark):
    # Made up for the test: a text whose last part alone tells the language.
    rows = [("x", "1 " * 40_000 + "zanzibar"), ("y", "kurz und gut"), ("y", "½ ²")]
    found = learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert b"zanzibar" in found["x"] and found["y"] == b"kurz und gut"
    marks = spark.createDataFrame([("½ ²",)], "text string")
    assert predict_language(marks, found).first().lang_pred == "und"


def test_features_are_the_pieces_of_all_words():
    def pieces(word: str) -> set[str]:
        sizes = ((2, 3) if word[0] in "漢毒" else ()) + ((4, 5, 6, 8) if len(word) > 8 else ())
        return {word[:n] for n in (4, 5, 6, 8)} | {word[i : i + n] for n in sizes for i in range(len(word) - n + 1)}

    # Made up for the test: short, long and repeated words, endless letters, and a script without spaces.
    words = ["a", "éé", "word", "straße", "eightlet", "ninelette", "überschwemmungen", "ha" * 40, "漢字", "毒" * 3 + "漢字かな交じり文の例"]
    found = WordFeatures()
    for text in (*words, "1_".join([*words, *words]), None, "", "12 _ ½"):
        own = [w for w in words if w in (text or "").split("1_")] or ["½"] * (text == "12 _ ½")
        expected = sorted({zlib.crc32(p.encode()) % FEATURES for w in own for p in pieces(w)})
        assert found.of(text).tolist() == expected


def test_toxicity_of_held_out_texts(spark):
    # Made up for the test: two kinds of bad words, one of which goes with the other.
    plain = [" ".join(f"word{(i * k) % 97}x" for k in range(1, 30)) for i in range(400)]
    rows = [(t + (" rudeness" if i % 4 == 0 else "") + (" cursed" if i % 8 == 0 else ""), int(i % 8 == 0), int(i % 4 == 0)) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "text string, curse int, toxic int")
    models = fit_chain(docs.limit(300), ["curse", "toxic"])
    odd = spark.createDataFrame([(None, 0, 0), ("", 0, 0)], docs.schema)
    scored = predict_chain(docs.union(odd), ["curse", "toxic"], models).collect()
    assert all((r.p_toxic >= 0.5) == (r.toxic == 1) and (r.p_curse >= 0.5) == (r.curse == 1) for r in scored)


def test_copies_do_not_fill_the_sample(spark):
    # Made up for the test: the text that comes first in the sample has more copies than the sample has room.
    rows = [(" ".join(f"word{(i * k) % 97}x" for k in range(1, 30)) + (" cursed" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    copies = spark.createDataFrame([docs.orderBy(F.xxhash64("text")).first()] * SAMPLE, docs.schema)
    scored = predict_chain(docs, ["toxic"], fit_chain(docs.union(copies), ["toxic"])).collect()
    assert all((r.p_toxic >= 0.5) == (r.toxic == 1) for r in scored)


def test_labelled_sample_takes_distinct_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}" if i % 9 else None) for i in range(200)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(100)], "doc_id long, toxic int")
    want = {(f"text {i % 40}", i % 2) for i in range(100) if i % 9 and i % 7}
    assert sorted(map(tuple, labelled_sample(docs, labels, ["toxic"]).collect())) == sorted(want)
    assert labelled_sample(docs, labels, ["toxic"], most=10).count() == 10


def test_toxic_words_late_in_long_runs_of_letters(spark):
    # Made up for the test: clauses without spaces, some with a word that stands for a bad one.
    signs = np.random.default_rng(9).integers(0x4E00, 0x5E00, (400, 24))
    clauses = ["".join(map(chr, s)) for s in signs]
    rows = [(c[:15] + ("壞話" if i % 4 == 0 else "") + c[15:], int(i % 4 == 0)) for i, c in enumerate(clauses)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    scored = predict_chain(docs, ["toxic"], fit_chain(docs.limit(300), ["toxic"])).collect()
    assert all((r.p_toxic >= 0.5) == (r.toxic == 1) for r in scored)


def test_line_cleaning(spark):
    prose = "\n".join(f"Line {i} tells of number {i * i} and of its root {i}, in plain words." for i in range(6))
    menu = "Home | News | About | Contact | Help\nAll rights reserved."
    rows = [("prose", prose), ("with menu", prose + "\n" + menu), ("menu", "\n".join([menu.replace("News", str(i)) for i in range(9)])),
            ("short", "Too short."), ("repeats", "over and over again. " * 20), ("null", None), ("empty", "")]
    got = {r.kept_name: r for r in clean_lines(spark.createDataFrame(rows, "kept_name string, text string")).collect()}
    assert {k for k, r in got.items() if r.kept} == {"prose", "with menu"}
    assert got["with menu"].cleaned == prose and got["null"].cleaned is None and got["empty"].cleaned == ""
    assert got["repeats"].n_repeat_words == 80 and got["repeats"].base_failed and got["prose"].n_repeat_words == 0
    assert clean_lines(spark.createDataFrame(rows, "kept_name string, text string")).filter("kept").count() == 2


def test_sentences_end_in_any_script(spark):
    ended = ["यह एक वाक्य है।", "هل هذا سؤال؟", "یہ ایک جملہ ہے۔", "នេះជាប្រយោគ។", "Սա նախադասություն է։", "他说：「好。」", "นี่คือประโยคที่ไม่มีเครื่องหมาย"]
    others = ["यह एक शीर्षक", "عنوان الصفحة", "首页", "Contact us", "English, Deutsch, ไทย"]
    docs = spark.createDataFrame([("\n".join(ended + others),)], "text string")
    assert clean_lines(docs).first().cleaned.split("\n") == ended


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), ["a", "b", "c", "d", None][min(i % 7, 4)]) for i in range(300)] + [(300, None, "a")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken, targets, sizes = Counter(), {}, Counter()
    for r in mixed.collect():
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 and t <= 2 * sizes[s] for s, t in targets.items())
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= len(targets)
    assert draw(mixed).columns == ["doc_id", "text", "source"]
    assert max(Counter(r.doc_id for r in draw(mixed).collect()).values()) == 2
    assert mix_sources(mixed.select("doc_id", "text", "source").limit(0)).count() == 0
