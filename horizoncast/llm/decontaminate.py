"""Benchmark decontamination: find test passages in the corpus with an FM-index per shard.

A window is 13 consecutive words of a benchmark item, or all its words if it has fewer.
Every batch of documents is a shard.  Its words are coded by the benchmark's vocabulary
and indexed; all windows are then searched backwards at once, located, and the words
they cover merged into removal spans.  Stretches that hold a pair of neighbouring words
found in no window cannot hold an occurrence and stay out of the index.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.fm_index import FmIndex
from horizoncast.llm.rows import documents, with_text_columns

WINDOW = 13
LEAST_PERCENT = 5
ITEMS_PER_PASS = 50_000
# Lower case; words are runs of ASCII letters, digits and anything beyond ASCII.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Windows:
    """The distinct windows of benchmark items, coded by the items' own vocabulary."""

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW):
        owners: dict[tuple, set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + size]), set()).add(item)
        self.codes = {w: i for i, w in enumerate(sorted(set(chain.from_iterable(owners))), 2)}  # 1 is any other word
        self.owners = list(owners.values())
        self.sizes = np.array([len(w) for w in owners], np.int64)
        self.phrases = np.full((len(owners), size), -1, np.int64)
        for row, window in zip(self.phrases, owners):
            row[size - len(window):] = [self.codes[w] for w in window]
        pairs = self.phrases[:, :-1] * (len(self.codes) + 2) + self.phrases[:, 1:]
        self.pairs = np.unique(pairs[self.phrases[:, :-1] >= 0])

    def find(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(words of each text; text, first word and window of each occurrence)."""
        split = [words_of(t) for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        none = np.empty(0, np.int64)
        if not len(self.phrases) or not counts.sum():
            return counts, none, none, none
        codes = np.fromiter(map(self.codes.get, chain.from_iterable(split), repeat(1)), np.int64, counts.sum())
        ends = np.cumsum(counts)
        joined = np.zeros(len(codes) + 1, bool)  # does the word belong with the one before it?
        known = np.flatnonzero((codes[:-1] > 1) & (codes[1:] > 1))
        joined[known + 1] = np.isin(codes[known] * (len(self.codes) + 2) + codes[known + 1], self.pairs)
        joined[ends] = False
        starts = np.flatnonzero(~joined[:-1])
        sizes = np.diff(starts, append=len(codes))
        fit = (sizes >= self.sizes.min()) & (codes[starts] > 1)
        starts, sizes = starts[fit], sizes[fit]
        if not len(starts):
            return counts, none, none, none
        # The stretches one after another, each closed by code 1.
        places = np.concatenate([np.append(np.arange(s, s + n), -1) for s, n in zip(starts, sizes)])
        window, at = FmIndex(np.where(places < 0, 1, codes[places])).search(self.phrases)
        first = places[at]
        text = np.searchsorted(ends, first, "right")
        return counts, text, first - (ends - counts)[text], window


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, removal ``spans`` and the ``items`` whose windows occur.

    Spans are (first word, word after the last), merged where they overlap or touch.  A
    null text has no words; items without words find nothing, and items with equal ids
    count as one.  Items are searched ``ITEMS_PER_PASS`` at a time, so that what each task
    holds of the benchmark is bounded.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).cast("binary").alias("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    keep = [c for c in (keep or docs.columns) if c.lower() not in ("n_words", "spans", "items")]
    found = docs.select(*dict.fromkeys([*keep, text]), F.array().cast("array<struct<first:bigint,end:bigint>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        windows = Windows([(r["item"], bytes(r["text"])) for r in part.collect()])

        def compute(texts: list[bytes | None], windows=windows) -> list:
            counts, where, first, window = windows.find(texts)
            spans, items = [[] for _ in texts], [set() for _ in texts]
            for t, a, w in sorted(zip(where.tolist(), first.tolist(), window.tolist())):
                items[t] |= windows.owners[w]
                end = a + int(windows.sizes[w])
                if spans[t] and a <= spans[t][-1]["end"]:
                    spans[t][-1]["end"] = max(end, spans[t][-1]["end"])
                else:
                    spans[t].append({"first": a, "end": end})
            return [counts, spans, [sorted(i) for i in items]]

        last = number == passes - 1
        new = with_text_columns(found, compute, "n_words bigint, new_spans array<struct<first:bigint,end:bigint>>, "
                                "new_items array<string>", text, [*dict.fromkeys([*keep, *([] if last else [text])]), "spans", "items"])
        found = new.select(*(c for c in new.columns if c not in ("spans", "items", "new_spans", "new_items", "n_words")),
                           "n_words", F.concat("spans", "new_spans").alias("spans"),
                           F.array_union("items", "new_items").alias("items"))
    if passes == 1:
        return found
    merged = F.expr("""aggregate(array_sort(spans), cast(array() as array<struct<first:bigint,end:bigint>>),
        (done, s) -> if(size(done) > 0 and s.first <= done[size(done) - 1].end,
            concat(slice(done, 1, size(done) - 1), array(struct(done[size(done) - 1].first as first,
                   greatest(done[size(done) - 1].end, s.end) as end))),
            concat(done, array(s))))""")
    return found.withColumns({"spans": merged, "items": F.array_sort("items")})


def judge(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` (words in removal spans) and ``contaminated``: at least 5 % of the words."""
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * LEAST_PERCENT))


def benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/benchmark.parquet").select("item_id", "text")


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Words of every document that repeat benchmark windows, and the verdict on it."""
    found = judge(find_passages(documents(spark, source, "doc_id", "text"), benchmark_items(spark, source), keep=["doc_id"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
