"""Spelling variants, collocations and license scans against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from horizoncast.llm import collocations, licenses, spelling

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
STEMS = ["station", "stations", "statione", "weather", "wether", "weathers", "bridges", "bridge", "bridged", "élèves", "elèves",
         "anana", "ananas", "annanas", "Repairs", "repair", "of", "the"]


def _texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return [" ".join(rnd.choices(STEMS, weights=[i * i for i in range(1, len(STEMS) + 1)], k=rnd.randint(0, 90))).replace("of the", rnd.choice([". the", "of\nthe", "of the"]))
            for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like the operators' own."""
    rows = [(i, t, random.Random(i).choice(["en", "de", None])) for i, t in enumerate(_texts(5, 400))]
    rows += [(900, None, "en"), (901, "", None), (202, "a b c d " * 9000, "fr"), (203, "rights, All rights\treserved", "en"),
             (203, "rights, All rights\treserved", "en"), (None, "CC-BY cc by", None), (204, "ΩΩ × ÷ 12", "el")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.withColumns({c: F.lit("x") for c in ("word", "n", "key", "row", "labels", "places", "score", "n_words", "group")})


def test_spelling_variants_equal_brute_force(spark, odd):
    n: Counter = Counter()
    for r in odd.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            w = w.translate(LOWER)
            h = zlib.crc32(f"{'null' if r.doc_id is None else r.doc_id}:{w}".encode())
            n[w[:h % len(w)] + w[h % len(w) + 1:] if h % spelling.DROP_ONE_IN == 0 else w] += 1
    del n[""]
    counts = spelling.word_counts(odd)
    assert {(r.word, r.n) for r in counts.collect()} == set(n.items())
    n = {w: c for w, c in n.items() if len(w) > 5}

    def one_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v and max(n[x] for x in v) >= 5 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}
    assert len(form) > 2
    for words_per_index in (50_000, 4):  # the smaller one splits the halves that several words share
        found = spelling.spelling_variants(counts.where("length(word) > 5"), words_per_index)
        assert {tuple(r) for r in found.collect()} == expected
    assert spelling.spelling_variants(counts.where("false")).collect() == []


def test_roots_follow_long_chains(spark):
    words = [("abcdefgh"[:i] + "x" * (10 - i), 5 ** i) for i in range(9)]
    found = {r.word: r.root for r in spelling.spelling_variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert set(found.values()) == {"abcdefghxx"} and len(found) == 9


@pytest.mark.parametrize("budget", [4_000_000, 300])
def test_collocations_equal_brute_force(odd, budget):
    counts: dict = defaultdict(Counter)
    for r in odd.collect():
        for piece in re.split("[.,;:!?\n-\r]", (r.text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 5):
                counts[r.lang or "und"].update(zip(*(words[i:] for i in range(k))))
    expected = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}
        ranked = []
        for p, a in frequent.items():
            if any(100 * b >= 80 * a for q, b in frequent.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, _, left, right = min((2_000_000 * a // (c[p[:i]] + c[p[i:]]), i, c[p[:i]], c[p[i:]]) for i in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in c.items() if len(p) == 1)
        expected |= {(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:20], 1)}
    assert len(expected) > 20
    assert {tuple(r) for r in collocations.collocations(odd, top=20, budget=budget).collect()} == expected
    assert collocations.collocations(odd.where("false")).collect() == []


def test_license_phrases_equal_brute_force(spark, odd):
    found = licenses.find_licenses(odd, licenses.license_notices(spark), keep=["doc_id", "text"]).collect()
    assert len(found) == odd.count()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))
        places = {(i, label) for label, p in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
        assert (r.n_words, {tuple(p) for p in r.places}) == (len(words), places)
    assert {r.doc_id: r.labels for r in found}[None] == ["cc-by"]
    assert licenses.find_licenses(odd.where("false"), licenses.license_notices(spark)).collect() == []
    assert all(not r.labels or r.places for r in licenses.find_licenses(odd, licenses.license_notices(spark).where("false")).collect())


def test_every_similar_notice_is_found(spark):
    """The filters of the join lose no block that holds enough of a notice close together."""
    rnd = random.Random(11)
    notices = licenses.license_notices(spark).collect()
    rows = []
    for i, notice in enumerate(notices * 4):
        words = notice.notice.split()
        if len(words) > 11:
            words[rnd.randrange(len(words))] = "Ipsum"  # one word of a long notice may differ
        filler = rnd.choices(["lorem", "dolor", "the", "license", "of"], k=rnd.randint(0, 200))
        at = rnd.randint(0, len(filler))
        rows.append((i, notice.label, " ".join([*filler[:at], *words, *filler[at:]])))
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    found = licenses.find_licenses(docs, licenses.license_notices(spark)).collect()
    assert [r.doc_id for r in found if r.label not in r.labels] == []
    assert all(0.9 <= r.score <= 1 for r in found)


def test_words_around_a_notice_do_not_change_it(spark):
    text = "Licensed under the Apache License, Version 2.0.\nWir fahren mit der Bahn, released last week."
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), licenses.license_notices(spark)).first()
    assert found.labels == ["apache-2.0"]
