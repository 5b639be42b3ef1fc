"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import Row
from pyspark.sql import functions as F

from horizoncast.llm import (bpe, decontaminate, language, page_text, personal, quality, repeats, simhash,
                             token_files)
from horizoncast.llm.fm_index import FmIndex

WORDS = "the old bridge over river was closed for repairs until spring and many people took a longer road".split()


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like the operators' own."""
    rows = [(1, _text(1, 80), "en", None), (2, _text(1, 80), "en", "s"), (3, None, None, "s"), (4, "", "en", "s"),
            (5, "x " * 30_000, "de", "s"), (6, "... 123 !", "de", None), (6, "... 123 !", "de", None), (None, "a b", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.withColumns({"kept": F.lit("x"), "fingerprint": F.lit("y"), "score": F.lit("z"), "spans": F.lit(0), "n_words": F.lit("w")})


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_simhash_groups_equal_brute_force(spark):
    base = _text(7, 400).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 9)] + [_text(s, 60) for s in range(60)] + [None, ""]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()

    def fingerprint(text):
        w = (text or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in zip(w, w[1:], w[2:])]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0
    prints = {r.doc_id: r.fingerprint % 2**64 for r in found}
    assert prints == {i: fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == group


def test_bpe_equals_the_library(tokenizer):
    parts = ["a", "aaa", " ", "  ", "\n", "'s", "é", "\xa0", "12", "!!", "<|endoftext|>", " the", "日本", "😀", "\0", "\r\n"]
    texts = ["".join(random.Random(i).choices(parts, k=i % 25)) for i in range(500)]
    model = bpe.BpeModel(bpe.read_description(None))
    from horizoncast.llm.units import UnitCodes
    counts, ids = UnitCodes(model.encode)(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert model.decode(found) == text


def test_token_files_round_trip(spark, tmp_path, tokenizer):
    texts = [_text(i, i) for i in range(60)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [7]).collect()] == [7]


def test_languages_on_held_out_texts(spark):
    words = {"en": WORDS, "xx": [w[::-1] + "u" for w in WORDS]}
    texts = [(" ".join(random.Random(i).choices(words[k], k=40)).encode(), k) for i in range(150) for k in words]
    model = language.fit([t for t, _ in texts[:200]], [k for _, k in texts[:200]])
    best = model.scores([t for t, _ in texts[200:]]).argmax(axis=1)
    assert np.mean([model.languages[b] == k for b, (_, k) in zip(best, texts[200:])]) > 0.98


def test_fm_index_finds_every_occurrence():
    codes = np.random.default_rng(1).integers(1, 5, 400)
    phrases = np.array([[-1, 1, 2], [3, 3, 1], [4, 1, 4], [9, 1, 1]])
    phrase, at = FmIndex(codes).search(phrases)
    expected = {(i, p) for i, ph in enumerate(phrases) for w in [ph[ph >= 0]] for p in range(len(codes) - len(w) + 1)
                if (codes[p:p + len(w)] == w).all()}
    assert set(zip(phrase.tolist(), at.tolist())) == expected


@pytest.mark.parametrize("per_pass", [1, 100])
def test_benchmark_passages(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", per_pass)
    items = [("a", _text(5, 30)), ("b", "only four words here"), (None, None), ("c", "")]
    docs = [(1, "x y " + _text(5, 30)[10:] + " z"), (2, "well, Only FOUR words; here!"), (3, _text(9, 50)), (4, None)]
    found = decontaminate.judge(decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1]["items"] == ["a"] and rows[1].contaminated and rows[1].n_hit >= 26
    assert rows[2]["items"] == ["b"] and rows[2].n_hit == 4
    assert not rows[3].contaminated and rows[4].n_words == 0


def test_personal_data_base_spans(spark):
    text = "é 😀 mail a.b@c.example.org or +1 (234) 555-1234, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "clean text without any")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal.find_personal_data(docs).collect()}
    shown = [(personal.KINDS[s.kind], text[s.start:s.end]) for s in spans[1] if s.base]
    assert shown == [("email", "a.b@c.example.org"), ("phone", "+1 (234) 555-1234"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert spans[2] == spans[3] == []
    clean = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert clean[2] is None and clean[3] == "clean text without any"
    assert "mail [EMAIL] or [PHONE], card [CARD], host [IP] not" in clean[1]


def test_personal_data_by_context(spark):
    """Names and credentials, all made up for the test, that only the words before them give away."""
    key = "k" * 50 + "7" * 250
    texts = ["Dear Mr Novak, thank you", "Ask Dr. Zoë O'Brien-Lind about it", "set password=hunter and go", 'use "api_key": "blue sky" here',
             "open ?token=x9&page=2 now", f"the token={key} is long", f"found {key} there", "Dear Customer, the old bridge was closed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [
        "Dear Mr [NAME], thank you", "Ask Dr. [NAME] about it", "set password=[SECRET] and go", 'use "api_key": "[SECRET]" here',
        "open ?token=[SECRET]&page=2 now", "the token=[SECRET] is long", "found [SECRET] there", texts[-1]]


def test_abstaining_labelers_do_not_outvote_the_others():
    votes = [(0, 1, 1, -1, 12), (1, 1, 1, -1, 32), (2, 1, 1, -1, 22), (3, 1, 1, -1, 19), (4, 0, -1, -1, 11), (4, 1, -1, 1, 13)]
    chance = personal._likelihoods([Row(kind=k, by_format=f, by_gazetteer=g, by_context=c, count=n) for k, f, g, c, n in votes])
    assert [c > 0.5 for c in chance] == [True, True, True, True, False, True]


def test_known_repeats_spread_over_all_buckets(monkeypatch):
    """A passage that most texts share must not send all its repeats to one bucket."""
    monkeypatch.setattr(repeats, "GROUP", 200)
    docs = list(range(64))
    rows = pa.RecordBatch.from_arrays(
        [pa.array(docs), pa.array([b"a" * 300] * 64), pa.array([[d << 9] for d in docs]), pa.array([[201]] * 64)],
        names=["doc", "text", "places", "sizes"])
    load = Counter()
    for batch in repeats._name_strings(100, 9, 16)(iter([rows])):
        for row in batch.to_pylist():
            load[row["bucket"]] += len(row["repeats"])
    assert sum(load.values()) == 64 * 200
    assert max(load.values()) <= 64 * 200 // 4


def test_repeats_equal_brute_force(spark):
    passage = _text(3, 60)
    rows = [(1, "start " + passage), (2, passage[20:] + " end"), (3, "ab" * 150), (4, None), (5, "é" * 80), (6, "short"),
            (7, "b" + "ab" * 90), (8, "start " + passage), (9, passage[:150] + "-" + passage[151:])]
    rng = random.Random(5)
    for i in range(10, 60):  # passages of few letters, cut and joined anywhere, also repeated within one text
        cuts = [rng.randrange(250) for _ in range(6)]
        rows.append((i, "".join(passage[c:c + rng.randrange(20, 190)] + "xy" * rng.choice([0, 0, 70]) for c in cuts)))
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for doc_id, text in rows:
        data, hit = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                hit.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert found[doc_id].kept == bytes(b for i, b in enumerate(data) if i not in hit)
        assert found[doc_id].n_spans == sum(i - 1 not in hit for i in hit)


def test_quality_statistics_and_outliers(spark):
    rows = [(i, _text(i, 200 + i % 50), "en", "s") for i in range(120)] + [(999, " ".join(w + "###" for w in _text(1, 200).split()), "en", "s"), (1000, "few", "en", "s")]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    for doc_id, text, _, _ in rows:
        w = text.split()
        times = Counter(zip(w, w[1:], w[2:]))
        hit = {j for i, k in enumerate(zip(w, w[1:], w[2:])) if times[k] > 1 for j in (i, i + 1, i + 2)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) == (len(w), sum(map(len, w)), text.count("#"), len(hit))
    assert not found[999].kept and not found[1000].kept
    assert sum(found[i].kept for i in range(120)) >= 118


def test_quality_of_small_groups(spark):
    """A source, or a language, with few texts is judged by the wider fit."""
    marked = lambda i: " ".join(w + "###" for w in _text(i, 200).split())
    rows = [(i, _text(i, 200 + i % 50), "en", f"s{i % 20}") for i in range(120)] + [(200 + i, _text(i, 220), "fr", "s") for i in range(5)]
    rows += [(998, marked(1), "en", "s3"), (999, marked(2), "fr", "s")]
    for kept, rejected in ((rows, {998, 999}), (rows[100:], {998, 999}), (rows[:3], set())):
        docs = spark.createDataFrame(kept, "doc_id long, text string, lang string, source string")
        found = quality.judge_quality(docs).collect()
        assert all(r.distance is not None for r in found)
        assert {r.doc_id for r in found if not r.kept} == rejected


def test_page_text(spark):
    page = ("<html><title>T</title><nav><a href=1>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<p>Four &lt; five"
            "</article><div class='comments'><p>Great text, thank you!</p></div><script>var x='<p>no</p>'</script><footer>&copy; X</footer>")
    found = page_text.extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "<p")], "page_id long, html string")).collect()
    assert found[0].text == "A & B\nOne two three.\nFour < five" and found[0].n_chars == len(found[0].text)
    assert found[1].text == ""


def test_page_text_without_article_element():
    """Short blocks between long paragraphs belong to the text, those among links do not."""
    long = ["The new line connects the station with the hospital and the university, and takes eleven minutes from end to end.",
            "Trams leave every ten minutes during the day and every half an hour at night, also on Sundays and on public holidays.",
            "A second line to the harbour is planned, but its route and its cost will only be decided after the elections."]
    short = ["New tram line opens", "Tickets and times", "Single ride two euros", "Children ride free", "Some doubt it."]
    page = (f"<body><div><a href=1>Home</a> <a href=2>Town</a></div><div><h1>{short[0]}</h1><p>{long[0]}</p><h2>{short[1]}</h2><p>{long[1]}</p>"
            f"<ul><li>{short[2]}</li><li>{short[3]}</li></ul><p>{short[4]}</p><p>{long[2]}</p></div>"
            "<div><a href=3>Bus strike ends</a></div><div>Terms of use</div></body>")
    tree = page_text.train_block_tree()
    assert page_text.main_text(page, tree).split("\n") == [short[0], long[0], short[1], long[1], *short[2:], long[2]]
    assert page_text.main_text(f"<p>{long[0]}</p>", tree) == long[0]


@pytest.mark.parametrize("start, end", [('<body class="single-post no-sidebar comments-open">', "</body>"),
                                        ('<body><div class="main with-sidebar">', "</div></body>"),
                                        ('<body><form id="aspnetForm">', "</form></body>")])
def test_page_text_within_page_wide_elements(start, end):
    """What the whole page stands in hides nothing; real sidebars and forms still go."""
    text = ["New tram line", "The new line connects the station with the hospital and the university, and takes eleven minutes from end to end.",
            "Trams leave every ten minutes during the day and every half an hour at night, also on Sundays and on public holidays."]
    page = (f'{start}<div class="sidebar-left"><p>Read also our other pages about trains</p></div><h1>{text[0]}</h1><p>{text[1]}</p>'
            f"<p>{text[2]}</p>{end}<form><p>Your name here</p></form>")
    assert page_text.main_text(page, page_text.train_block_tree()).split("\n") == text


@pytest.mark.parametrize("piece", ["<a x ", "<div>", '<a x="', "<script ", "<! ", "<p '", "</div"])
def test_page_text_of_broken_markup_takes_linear_time(piece):
    tree, took = page_text.train_block_tree(), []
    for size in (100_000, 800_000):
        start = time.process_time()
        page_text.main_text(piece * (size // len(piece)), tree)
        took.append(time.process_time() - start)
    assert took[1] < 24 * took[0] + 0.5
