"""Phrases against a plain count in Python."""

import random
import re
from collections import Counter

from marketlens.llm import collocations as C


def _plain(rows, most):
    words, found = Counter(), {}
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            found.setdefault(lang, Counter()).update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    out = []
    for lang, n in found.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= C.SUPPORT}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= C.PART * frequent[q]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def _texts(n):
    rng = random.Random(7)
    common = ["New", "york", "city", "é", "the", "of", "a-b", "É", "x\x00"]
    return [(rng.choice(["en", "en", "fr", None, "und"]), "".join(rng.choice(common) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randrange(60)))) for _ in range(n)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = [*_texts(150), (None, None), ("en", ""), ("en", " ,. "), ("de", "a single text"), ("en", "new york city " * 3000), *[("es", "one and the same")] * 12]
    docs = spark.createDataFrame([(lang, text, 1, "z") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(7)
    want = _plain(rows, 25)
    assert {r[0] for r in want} == {"en", "fr", "und", "es"}
    for held in (C._HELD, 50):  # counts passed on at the end, and many times
        monkeypatch.setattr(C, "_HELD", held)
        assert sorted(tuple(r) for r in C.collocations(docs, 25).collect()) == want


def test_no_texts(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string"), 5).count() == 0


def test_scores_of_counts_whose_products_pass_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "a", big), ("en", "b", big - 1), ("en", "a b", big - 2), ("en", None, 9 * big)], "grp string, phrase string, n long")
    monkeypatch.setattr(C, "count_phrases", lambda texts: counts)
    row = C.collocations(spark.createDataFrame([("en", "")], "lang string, text string"), 5).first()
    assert row.score == 1_000_000 * (big - 2) ** 2 // (big * (big - 1)) and row.n == 9 * big
