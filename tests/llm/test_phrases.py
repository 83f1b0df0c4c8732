"""Collocations against plain counting, with fingerprints of full length and ones that collide."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetpulse.llm.phrases import best_phrases, collocations


def plain(rows, least, cover):
    seen, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                seen[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in seen.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in known.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= cover * a for q, b in known.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
    return found


@pytest.mark.parametrize("bits", [64, 8])
def test_collocations_match_plain_counts(spark, bits):
    dice = np.random.default_rng(1)
    words = ["of", "the", "New", "new", "York", "york", "city", "É", "é", "x y", "a-b", "1"]
    rows = []
    for i in range(300):  # made up for the test
        picked = [words[k] for k in dice.integers(0, len(words), 12)]
        ends = [[" ", "  ", "\t", ", ", ".", "\n", " ", " "][k] for k in dice.integers(0, 8, 12)]
        rows.append(([None, "en", "en", "fr"][i % 4], "".join(w + e for w, e in zip(picked, ends))))
    rows += [("en", None), ("en", ""), (None, " \t.\n"), ("de", "alone"), rows[1], rows[1]]
    docs = spark.createDataFrame([(i if i % 9 else None, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    got = collocations(docs, least=10, bits=bits).collect()
    want = plain(rows, 10, 50)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 50
    assert collocations(docs.limit(0)).count() == 0


def test_best_phrases_by_score_count_and_bytes(spark):
    rows = [(lang, f"p{i} é" if i % 3 else f"p{i} z", i % 7, i % 5) for lang in ("en", "fr") for i in range(400)]
    got = best_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 50).collect()
    for lang in ("en", "fr"):
        want = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[3], -r[2], r[1].encode()))[:50]
        assert [(r.phrase, r["rank"]) for r in sorted(got, key=lambda r: r["rank"]) if r.lang == lang] == [(w[1], n + 1) for n, w in enumerate(want)]
