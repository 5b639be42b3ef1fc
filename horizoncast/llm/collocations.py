"""Phrase collocations: frequent phrases counted in truncated suffix trees, built group by group.

Every word starts a suffix of up to ``LONGEST`` words within its piece of text.  The tree of
all suffixes is too large for one task, so it is partitioned vertically: suffixes are
grouped by their first word, and where a first word alone would fill a good part of a
group's budget, by their first two, three or four words.  Each group builds its own subtree,
cut at depth ``LONGEST``: its suffixes in order, with equal ones as one leaf and how often it
occurs.  How often a phrase occurs is the total of the leaves below it.

Prefixes are sized by counting them in a fixed number of buckets.  The same counts tell which
pairs of words are too rare for any frequent phrase; suffixes end before such a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.llm.rows import CHUNK_BYTES, documents, stored

LONGEST = 4
LEAST_COUNT = 30
SCALE = 2_000_000
CONTAINED_PERCENT = 80
TOP = 2000
SUFFIXES_PER_GROUP = 2_000_000
BUCKETS = 1 << 24
SALTS = 64
# A-Z in lower case, tabs as blanks; punctuation and line ends close a piece.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
NODE = "lang string, phrase string, n bigint"


def _mixed(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit key of a prefix from that of the prefix before it and its last word's hash."""
    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(32))


class _Coded:
    """Texts of one language as numbers of their distinct words, 0 between pieces."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        joined = b"\n".join([*texts, b""]).translate(PIECES).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([joined], pa.large_string()), " ").values.dictionary_encode()
        names = words.dictionary.to_pylist()
        breaks = np.array([names.index(""), names.index("\n")])
        number = np.cumsum(np.isin(np.arange(len(names)), breaks, invert=True))
        number[breaks] = 0
        codes = words.indices.to_numpy()
        self.codes = number[codes[codes != breaks[0]]]
        self.words = [n for n in names if n not in ("", "\n")]
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, ["", *self.words]), np.uint64, len(self.words) + 1)

    def prefix_buckets(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Buckets of the first 1, 2, ... words of each suffix, given as rows of word numbers."""
        key = np.full(len(rows), xxhash.xxh64_intdigest(self.lang), np.uint64)
        for column in rows.T:
            key = _mixed(key, self.hashes[column])
            yield (key % np.uint64(BUCKETS)).astype(np.int64)

    def runs(self, size: int) -> np.ndarray:
        """The ``size`` words from every word on, as far as its piece has so many."""
        rows = np.lib.stride_tricks.sliding_window_view(self.codes, size) if len(self.codes) >= size else np.empty((0, size), np.int64)
        return rows[(rows > 0).all(axis=1)]

    def suffixes(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct suffixes of two words or more and their counts, ended before a rare pair of words.

        One row of ``LONGEST`` word numbers each, 0 past the end.  ``frequent`` has a bit for every bucket.
        """
        padded = np.concatenate([self.codes, np.zeros(LONGEST, np.int64)])
        pairs = np.stack([padded[:-1], padded[1:]], axis=1)
        *_, bucket = self.prefix_buckets(pairs)
        joined = (pairs > 0).all(axis=1) & (frequent[bucket >> 3] >> (bucket & 7) & 1 > 0)
        at = np.flatnonzero(joined)
        going, columns = np.ones(len(at), bool), [padded[at].astype(np.int32)]
        for k in range(1, LONGEST):
            going = going & joined[at + k - 1]
            columns.append(np.where(going, padded[at + k], 0).astype(np.int32))
        names = [f"w{k}" for k in range(LONGEST)]
        leaves = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
        return np.stack([leaves[n].to_numpy() for n in names], axis=1), leaves["count_all"].to_numpy()


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[_Coded]:
    """The texts (lang, text) of a task by language, a few MB at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size >= CHUNK_BYTES:
                yield from (_Coded(k, v) for k, v in held.items())
                held, size = {}, 0
    yield from (_Coded(k, v) for k, v in held.items())


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n, bucket): how often every word occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _coded(batches):
            n = np.bincount(part.codes, minlength=len(part.words) + 1)[1:]
            bucket, = part.prefix_buckets(np.arange(1, len(part.words) + 1)[:, None])
            yield pa.RecordBatch.from_arrays([pa.array([part.lang] * len(n), pa.string()), pa.array(part.words, pa.string()),
                                              pa.array(n), pa.array(bucket)], names=["lang", "phrase", "n", "bucket"])
    counts = texts.mapInArrow(run, f"{NODE}, bucket bigint")
    return counts.groupBy("lang", "phrase", "bucket").agg(F.sum("n").alias("n"))


def _prefix_counts(texts: DataFrame, size: int, within: np.ndarray | None) -> DataFrame:
    """(bucket, n) of the prefixes of ``size`` words; only those that continue one of the buckets ``within``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _coded(batches):
            *_, shorter, bucket = part.prefix_buckets(part.runs(size))
            found, n = np.unique(bucket if within is None else bucket[np.isin(shorter, within)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["bucket", "n"])
    return texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def _sized_prefixes(texts: DataFrame, words: DataFrame, least: int, budget: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A bit for every bucket whose pairs of words occur ``least`` times, and each size's crowded buckets.

    A crowded bucket holds over a quarter of a group's budget, so there are at most
    4 x words / budget of each size.  The bits take ``BUCKETS`` / 8 bytes, whatever the texts.
    """
    def crowded(counts: DataFrame) -> np.ndarray:
        return np.sort(np.array([r.bucket for r in counts.where(F.col("n") > budget // 4).select("bucket").collect()], np.int64))

    pairs = stored(_prefix_counts(texts, 2, None), "pairs")
    frequent = np.zeros(BUCKETS // 64, np.int64)
    bits = pairs.where(F.col("n") >= least).groupBy((F.col("bucket") / 64).cast("int").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket % 64 as int)))").alias("bits"))
    for r in bits.collect():
        frequent[r.place] = r.bits
    sizes = [crowded(words.groupBy("bucket").agg(F.sum("n").alias("n"))), crowded(pairs)]
    while len(sizes) < LONGEST - 1 and len(sizes[-1]):
        sizes.append(crowded(_prefix_counts(texts, len(sizes) + 1, sizes[-1])))
    return frequent.view(np.uint8), sizes


def _grouped_suffixes(texts: DataFrame, frequent: np.ndarray, crowded: list[np.ndarray], groups: int) -> DataFrame:
    """(group, lang, depth, suffix, n): leaves of the suffix tree, routed by their first ``depth`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _coded(batches):
            rows, n = part.suffixes(frequent)
            route, depth = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int8)
            going = np.ones(len(rows), bool)
            for bucket, full in zip_longest(part.prefix_buckets(rows), crowded):
                route[going], depth[going] = bucket[going], depth[going] + 1
                going &= np.isin(bucket, full) if full is not None else False
            words = pa.array([None, *part.words], pa.string())
            suffix = pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in rows.T), " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays(
                [pa.array((route % groups).astype(np.int32)), pa.array([part.lang] * len(n), pa.string()),
                 pa.array(depth), suffix, pa.array(n)], names=["group", "lang", "depth", "suffix", "n"])
    return texts.mapInArrow(run, "group int, lang string, depth tinyint, suffix string, n bigint")


def _subtree(least: int):
    def run(leaves: pa.Table) -> pa.Table:
        """Inner nodes of two words or more: phrase and the total of its leaves.

        A phrase shorter than its leaves' routing prefix has leaves in other groups too, so it is
        kept whatever its total here.
        """
        leaves = leaves.combine_chunks()
        lists = pc.split_pattern(leaves["suffix"], " ").combine_chunks()
        words, sizes = lists.values.dictionary_encode(), np.diff(lists.offsets.to_numpy())
        langs = leaves["lang"].combine_chunks().dictionary_encode()
        codes = np.zeros((len(sizes), LONGEST), np.int64)
        codes[np.arange(LONGEST) < sizes[:, None]] = words.indices.to_numpy() + 1
        lang = langs.indices.to_numpy()
        order = np.lexsort([*codes.T[::-1], lang])
        codes, lang, n = codes[order], lang[order], leaves["n"].to_numpy()[order]
        depth, names = leaves["depth"].to_numpy()[order], pa.concat_arrays([pa.array([None], words.dictionary.type), words.dictionary])
        new = np.diff(lang, prepend=-1) != 0
        nodes = []
        for size in range(1, LONGEST + 1):
            new |= np.diff(codes[:, size - 1], prepend=-1) != 0
            starts = np.flatnonzero(new)
            if size == 1 or not len(starts):
                continue
            totals = np.add.reduceat(n, starts)
            keep = (codes[starts, size - 1] > 0) & ((totals >= least) | (depth[starts] > size))
            at = starts[keep]
            phrase = pc.binary_join_element_wise(*(names.take(pa.array(codes[at, k])) for k in range(size)), " ")
            nodes.append(pa.table([langs.dictionary.take(pa.array(lang[at])), phrase, pa.array(totals[keep])], ["lang", "phrase", "n"]))
        return pa.concat_tables(nodes) if nodes else pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()),
                                                               "n": pa.array([], pa.int64())})
    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                  budget: int = SUFFIXES_PER_GROUP) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``LONGEST`` words that occur ``least`` times in a language, and words per language.

    Returns ((lang, phrase, n), (lang, n)).  Texts are cut at punctuation and line ends into
    pieces, pieces at blanks and tabs into words; A-Z is lower-cased.  Phrases stay within a
    piece; overlapping occurrences count.  A null language counts as ``und``, a null text as
    empty.  ``budget`` is the number of suffixes a task may hold; groups are about half full.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words = stored(_word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    suffixes = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent, crowded = _sized_prefixes(texts, words, least, budget)
    nodes = (_grouped_suffixes(texts, frequent, crowded, max(1, -(-2 * suffixes // budget))).groupBy("group")
             .applyInArrow(_subtree(least), NODE))
    longer = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return longer.unionByName(words.select("lang", "phrase", "n")).where(F.col("n") >= least), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least: int = LEAST_COUNT,
                 budget: int = SUFFIXES_PER_GROUP) -> DataFrame:
    """Each language's ``top`` phrases whose words occur together more often than by themselves.

    Returns lang, rank, phrase, a, l, r, n, score.  A phrase with ``a`` occurrences is cut in two
    parts where ``score`` = floor(SCALE * a / (l + r)) is lowest, ``l`` and ``r`` being the parts'
    occurrences; among equals the first cut counts.  Phrases that mostly occur within one longer
    phrase are left out.  ``n`` is the number of words of the language.  Languages without a
    frequent phrase give no row.
    """
    counts, totals = phrase_counts(docs, text, lang, least, budget)
    counts = stored(counts, "phrases")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr(f"cast({SCALE} as decimal(18,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    best = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1),
        i -> array_join(slice(words, i, m), ' '))))""")
    around = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (best.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce("longer", F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * CONTAINED_PERCENT)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # One language may hold most phrases: its parts are ranked first, and only their best ones together.
    salted = free.withColumn("part", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    few = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
           .where(F.col("rank") <= top))
    ranked = (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(documents(spark, source, "lang", "text"))
