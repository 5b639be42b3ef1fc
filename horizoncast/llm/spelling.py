"""Spelling variants: words within one edit, found with a bidirectional FM-index.

A word with one edit keeps one of its halves unchanged.  The index holds a vocabulary
with a mark around every word, once as it is and once reversed, so that both directions
can be searched: match the last (or first) half exactly, then extend across the other
half, allowing one error.  A search state is an interval of suffix ranks; a match ends in
the rank of its word.

The vocabulary is dealt out by halves: a word can only be near words that share its first
or its last half, so each task indexes the words that its own searches can reach.  A half
that very many words share is split into a grid of indexes and searches of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.fm_index import FmIndex
from horizoncast.llm.rows import CHUNK_BYTES, documents, stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_TIMES = 5
DROP_ONE_IN = 199
WORDS_PER_INDEX = 50_000
# Latin-1 letters, A-Z in lower case; everything else parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _checksums(doc_ids: list[str], words: list[bytes], doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """crc32 of ``<doc id>:<word>`` for each pair of ``doc`` and ``word`` numbers.

    A checksum is linear: that of a joined text is the word's own, changed by how far the
    checksum before it moves over as many bytes.  So every document and every length is
    computed once, not every pair.
    """
    own = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lengths, place = np.unique(sizes, return_inverse=True)
    before = [zlib.crc32(f"{d}:".encode()) for d in doc_ids]
    blanks = [bytes(int(n)) for n in lengths]
    moved = np.array([[zlib.crc32(b, c) ^ zlib.crc32(b) for b in blanks] for c in before], np.int64)
    return own[word] ^ moved.reshape(len(doc_ids), len(lengths))[doc, place[word]]


def _counted(ids: list, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Distinct words of some texts and their numbers, one letter deleted where the checksum says so."""
    split = [(t or "").encode("latin-1", "replace").translate(LETTERS).split() for t in texts]
    doc = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
    word, found = pd.factorize(np.array([w for words in split for w in words], object))
    plain = [w.decode("latin-1") for w in found]
    checksum = _checksums(ids, [w.encode() for w in plain], doc, word)
    cut = checksum % DROP_ONE_IN == 0
    counts = np.bincount(word[~cut], minlength=len(plain)).tolist()
    for w, c in zip(word[cut].tolist(), checksum[cut].tolist()):
        at = c % len(plain[w])
        plain.append(plain[w][:at] + plain[w][at + 1:])
        counts.append(1)
    return plain, np.array(counts, np.int64)


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) over all whole texts: runs of Latin letters, A-Z in lower case.

    One run in ``DROP_ONE_IN``, chosen by the checksum of id and run, loses one letter, which
    plants misspellings to be found.  A null text has no words; a null id counts as "null".
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("null")).alias("id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            ends = np.cumsum([len(t or "") for t in texts]) // CHUNK_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    words, n = _counted(ids[part[0]:part[-1] + 1], texts[part[0]:part[-1] + 1])
                    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], names=["word", "n"])

    return rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where("word != ''")


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words one after another, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, words), np.int64, len(words)))


def _one_way(indexed: list[str], asked: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked, indexed) of words one edit apart where the last ``exact`` letters of the asked one match.

    ``indexed`` is sorted and has no repeats.  Searches run backwards from the mark that ends a word.
    """
    points, sizes = _letters(indexed)
    letters, codes = np.unique(points, return_inverse=True)
    text = np.insert(codes + 2, np.append(np.cumsum(sizes) - sizes, len(codes)), 1)  # 1 marks the words' borders
    index = FmIndex(text)
    letters_in_use = np.arange(2, len(letters) + 2)

    points, sizes = _letters(asked)
    place = np.minimum(np.searchsorted(letters, points), len(letters) - 1)
    pattern = np.where(letters[place] == points, place + 2, 0)  # 0: no indexed word has this letter
    first = np.cumsum(sizes) - sizes

    def extend(low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = np.maximum(code, 1)
        low, high = (index.before[known] + index.rank(known, at) for at in (low, high))
        return low, np.where(code > 0, high, low)

    word = np.arange(len(asked))
    left = sizes.copy()  # letters still to match, from the end
    low, high = extend(np.zeros(len(asked), np.int64), np.full(len(asked), len(index.last)), np.ones(len(asked), np.int64))
    wrong = [np.empty((0, 4), np.int64)]  # states with their one error: word, letters left, interval
    done = []
    while len(word) or len(wrong):
        bad = np.concatenate(wrong) if wrong else np.empty((0, 4), np.int64)
        bad = bad[bad[:, 2] < bad[:, 3]]
        over = bad[:, 1] == 0
        # The mark before the word closes the match; the rows it leads to are in the order of the words.
        row, end = extend(bad[over, 2], bad[over, 3], np.ones(over.sum(), np.int64))
        done.append(np.stack([bad[over, 0][row < end], row[row < end]], axis=1))
        bad = bad[~over]
        wrong = []
        if len(bad):
            a, b = extend(bad[:, 2], bad[:, 3], pattern[first[bad[:, 0]] + bad[:, 1] - 1])
            wrong.append(np.stack([bad[:, 0], bad[:, 1] - 1, a, b], axis=1))
        free = left <= (sizes - exact)[word]  # past the exact half: one error may happen here
        if free.any():
            w, n, a, b = (x[free] for x in (word, left, low, high))
            near = np.repeat(np.arange(len(w)), len(letters_in_use))
            code = np.tile(letters_in_use, len(w))
            x, y = extend(a[near], b[near], code)
            wrong.append(np.stack([w[near], n[near], x, y], axis=1))  # the indexed word has a letter more
            swap = (n[near] > 0) & (pattern[np.maximum(first[w[near]] + n[near] - 1, 0)] != code)
            wrong.append(np.stack([w[near], n[near] - 1, x, y], axis=1)[swap])  # or another letter
            short = n > 0
            wrong.append(np.stack([w, n - 1, a, b], axis=1)[short])  # or a letter less
        go = left > 0
        word, left, low, high = word[go], left[go] - 1, low[go], high[go]
        low, high = extend(low, high, pattern[first[word] + left])
        alive = low < high
        word, left, low, high = word[alive], left[alive], low[alive], high[alive]
    found = np.unique(np.concatenate(done), axis=0)
    # Row 0 is the end of the text, row 1 the mark after the last word; then come the marks before words.
    return found[:, 0], found[:, 1] - 2


def near_words(indexed: list[str], asked: list[str], backwards: bool) -> list[tuple[int, int]]:
    """(asked, indexed) numbers of words exactly one edit apart that share a half.

    That is the last half of the asked word, or with ``backwards`` the first.  Pairs that share both
    are found by the first half alone, so that no pair comes twice.
    """
    turned = [w[::-1] for w in indexed] if backwards else indexed
    order = sorted(range(len(turned)), key=turned.__getitem__)
    halves = np.array([len(w) // 2 if backwards else len(w) - len(w) // 2 for w in asked], np.int64)
    ask, hit = _one_way([turned[i] for i in order], [w[::-1] for w in asked] if backwards else asked, halves)
    pairs = [(a, order[h]) for a, h in zip(ask.tolist(), hit.tolist())]
    if backwards:
        return pairs
    return [(a, h) for a, h in pairs if not indexed[h].startswith(asked[a][:len(asked[a]) // 2])]


def _search(table: pa.Table) -> pa.Table:
    """Best and number of near words for each asked word of one group of halves."""
    rows = table.to_pandas()
    out = []
    for side, part in rows.groupby("side"):
        known = part[part.indexed].drop_duplicates("word").reset_index(drop=True)
        asked = part[~part.indexed].drop_duplicates("word").reset_index(drop=True)
        if len(known) and len(asked):
            pairs = near_words(known.word.tolist(), asked.word.tolist(), bool(side == 0))
            found = pd.DataFrame(pairs, columns=["ask", "hit"])
            found = pd.DataFrame({"word": asked.word.to_numpy()[found.ask], "near": known.word.to_numpy()[found.hit],
                                  "near_n": known.n.to_numpy()[found.hit]})
            out.append(found)
    pairs = pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": []})
    best = pairs.sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", as_index=False).agg(
        near=("near", "first"), near_n=("near_n", "first"), n_near=("near", "size"))
    return pa.Table.from_pandas(best, pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64()),
                                                 ("n_near", pa.int64())]), preserve_index=False)


def _halves(words: DataFrame) -> DataFrame:
    """Every word once per half it asks for, and per half under which another word may ask for it.

    ``side`` is 0 for first halves and 1 for last ones.  A word of m letters asks for its first
    m // 2 letters or for the rest; words near it have one letter more, one less or as many.
    """
    m = F.length("word")
    heads = F.array_distinct(F.array(F.floor((m - 1) / 2), F.floor(m / 2), F.floor((m + 1) / 2)))
    tails = F.array_distinct(F.array(*(F.ceil(x / 2) for x in (m - 1, m, m + 1))))
    entry = lambda side, half, indexed: F.struct(F.lit(side).alias("side"), half.alias("half"), F.lit(indexed).alias("indexed"))
    rows = F.concat(F.transform(heads, lambda k: entry(0, F.left(F.col("word"), k), True)),
                    F.transform(tails, lambda k: entry(1, F.right(F.col("word"), k), True)),
                    F.array(entry(0, F.left(F.col("word"), F.floor(m / 2)), False), entry(1, F.right(F.col("word"), F.ceil(m / 2)), False)))
    return words.select("word", "n", F.inline(rows))


def spelling_variants(words: DataFrame, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """Each word with its form: the far more frequent word one edit away.

    ``words`` has distinct words and their counts ``n``.  Returns word, form, root, n, n_near,
    form_n.  The form is the near word with the greatest count, the first in code-point order
    among equals, if that count is at least ``FORM_TIMES`` its own; root follows forms to the
    last.  Null words are ignored.
    """
    words = stored(words.select("word", "n").where("word is not null"), "vocabulary")
    halves = stored(_halves(words), "halves")
    # At most (indexed rows / words_per_index) halves are that common.
    common = (halves.where("indexed").groupBy("side", "half").count()
              .where(F.col("count") > words_per_index // 2)
              .select("side", "half", F.ceil(F.col("count") / (words_per_index / 2)).cast("int").alias("parts")))
    dealt = halves.join(F.broadcast(common), ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # The words and the askers of such a half meet in a grid: each cell holds one part of both.
    own, every = F.pmod(F.hash("word"), "parts"), F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.transform(every, lambda i: F.when(F.col("indexed"), own * F.col("parts") + i).otherwise(i * F.col("parts") + own))
    groups = max(1, -(-2 * halves.where("indexed").count() // words_per_index))
    found = (dealt.withColumn("part", F.explode(part))
             .withColumn("group", F.when(F.col("parts") > 1, F.xxhash64("side", "half", "part"))
                         .otherwise(F.pmod(F.xxhash64("side", "half"), F.lit(groups))))
             .select("group", "side", "indexed", "word", "n")
             .groupBy("group").applyInArrow(_search, "word string, near string, near_n bigint, n_near bigint"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    follows = -F.col("best.less") >= FORM_TIMES * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(follows, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form; each pass doubles how far a word looks ahead."""
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left"), "roots")
        if not moved.where("next is not null").limit(1).count():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def document_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Spelling variants among the words of all documents with six letters and five occurrences."""
    counts = word_counts(documents(spark, source, "doc_id", "text"))
    return spelling_variants(counts.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)))
