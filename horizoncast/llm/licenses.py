"""License scans: an exact set-similarity join between text blocks and license notices.

A block is a window of ``BLOCK`` consecutive words; windows start every ``STEP`` words, so
any run of ``STEP`` words lies whole in one of them.  A notice is found in a block that
holds at least ``CONTAINMENT`` of its distinct words.  Words are put in one global order,
the rarest in the corpus first.  A block that holds enough of a notice must share one of
the notice's first few words in that order (prefix filter), have enough words itself
(length filter) and enough words left after the shared one (positional filter); only such
pairs are compared.  The filters never lose a pair.  What is found must also stand close
together: all within ``SPREAD`` times the notice's length, so that words of the text around
a notice do not turn it into another one.  All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.rows import documents, stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
STEP = 32
BLOCK = 2 * STEP
CONTAINMENT = 0.9
SPREAD = 1.25


def license_notices(spark: SparkSession) -> DataFrame:
    """The notices that come with the library: label, notice."""
    lines = (resources.files(__package__) / "license_notices.tsv").read_text().splitlines()[1:]
    return spark.createDataFrame([line.split("\t") for line in lines], "label string, notice string")


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and anything beyond ASCII.  A null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD, -1), "")


def _phrase_places(words: Column, marks: Column, label: str, phrase: str) -> Column:
    parts = phrase.split()
    anchor = parts.index(max(parts, key=len))

    def stands(at: Column) -> Column:
        same = [F.coalesce(F.get(words, at + (i - anchor)) == part, F.lit(False)) for i, part in enumerate(parts)]
        return reduce(and_, same)
    return F.transform(F.filter(marks, stands), lambda at: F.struct((at - anchor).alias("first"), F.lit(label).alias("label")))


def _places(words: Column, marks: Column) -> Column:
    """Where the words of a phrase stand one after another: structs of first word and label."""
    return F.concat(*(_phrase_places(words, marks, label, phrase) for label, phrase in PHRASES.items()))


def _ordered_notices(notices: DataFrame, docs: DataFrame, text: str, containment: float) -> tuple[list[str], DataFrame]:
    """Notice words from the rarest in the corpus on, and notices as sorted numbers of these words."""
    rows = notices.select("label", F.array_distinct(words_of(F.col("notice"))).alias("words")).where("size(words) > 0").collect()
    known = sorted({w for r in rows for w in r.words})
    if not rows:
        return [], notices.sparkSession.createDataFrame([], "notice int, label string, tokens array<int>, least int")
    counted = (docs.select(F.explode(F.filter(words_of(F.col(text)), lambda w: w.isin(known))).alias("word"))
               .groupBy("word").count().collect())  # at most one row for each word of a notice
    counts = {r["word"]: r["count"] for r in counted}
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    number = {w: i for i, w in enumerate(order)}
    table = [(n, r.label, sorted(number[w] for w in r.words), ceil(containment * len(r.words) - 1e-9)) for n, r in enumerate(rows)]
    return order, notices.sparkSession.createDataFrame(table, "notice int, label string, tokens array<int>, least int")


def _similar(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """(row, label, share) for each block and notice that meet the notice's least overlap.

    ``blocks`` has row, block (sorted word numbers) and line (the number of every word in its
    place, -1 for words of no notice).  The notices are a small fixed table.
    """
    prefixes = notices.select("*", F.posexplode(F.slice("tokens", 1, F.size("tokens") - F.col("least") + 1)).alias("i", "token"))
    tokens = blocks.select("*", F.posexplode("block").alias("j", "token"))
    left = F.least(F.size("tokens") - F.col("i"), F.size("block") - F.col("j"))
    pairs = (tokens.join(F.broadcast(prefixes), "token")
             .where((F.size("block") >= F.col("least")) & (left >= F.col("least"))))
    shared = F.size(F.array_intersect("block", "tokens"))
    width = F.least(F.ceil(F.size("tokens") * SPREAD), F.lit(STEP)).cast("int")
    closest = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("line") - width + 1, F.lit(1))),
                                      lambda start: F.size(F.array_intersect(F.slice("line", start, width), "tokens"))))
    return (pairs.where(shared >= F.col("least")).withColumn("held", closest).where("held >= least")
            .select("row", "label", (F.col("held") / F.size("tokens")).alias("share")))


def find_licenses(docs: DataFrame, notices: DataFrame, text: str = "text", keep: list[str] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with the license phrases and notices of every whole text.

    Adds ``n_words``; ``places``, the phrases of ``PHRASES`` found word for word as (first
    word, label); ``labels``, the sorted distinct labels of phrases and similar notices; and
    ``score``: 1 with a phrase, else the greatest share of a found notice's words, else 0.
    One row per input row.  Null and empty texts have no words and no labels.  Columns of
    ``docs`` with these names are replaced.  ``notices`` has label and notice, one short
    notice of at most ``STEP`` words per row; it is broadcast.
    """
    new = ["n_words", "places", "labels", "score"]
    keep = [c for c in (keep or docs.columns) if c.lower() not in new]
    order, numbered = _ordered_notices(notices, docs, text, containment)
    rare = [order[i] for r in numbered.collect() for i in r.tokens[:len(r.tokens) - r.least + 1]]
    anchors = [max(p.split(), key=len) for p in PHRASES.values()]
    words, marks = F.col("_words"), F.col("_marks")

    def line(start: Column) -> Column:
        return F.transform(F.slice(words, start * STEP + 1, BLOCK), lambda w: F.when(
            w.isin(order), F.array_position(F.array(*map(F.lit, order)), w) - 1).otherwise(-1).cast("int"))

    near = F.filter(marks, lambda at: F.get(words, at).isin(rare))
    starts = F.array_distinct(F.flatten(F.transform(near, lambda at: F.array(
        F.floor(at / STEP).cast("int"), F.greatest(F.floor(at / STEP).cast("int") - 1, F.lit(0))))))
    split = docs.select(F.struct(*keep).alias("_kept"), words_of(F.col(text)).alias("_words"))
    marked = split.select("_kept", "_words", F.filter(F.transform(words, lambda w, i: F.when(
        w.isin([*rare, *anchors]), i).otherwise(-1)), lambda i: i >= 0).alias("_marks"))
    # Written once: the row numbers stay the same when lost tasks run again.
    found = stored(marked.select("_kept", F.monotonically_increasing_id().alias("row"), F.size(words).cast("long").alias("n_words"),
                                 _places(words, marks).alias("places"),
                                 F.transform(starts, line).alias("lines")), "license-blocks")
    blocks = found.select("row", F.explode("lines").alias("line")).withColumn(
        "block", F.array_sort(F.array_remove(F.array_distinct("line"), -1)))
    similar = (_similar(blocks, numbered)
               .groupBy("row").agg(F.collect_set("label").alias("_notices"), F.max("share").alias("_share")))
    phrases = F.transform("places", lambda p: p.label)
    labels = F.array_sort(F.array_union(phrases, F.coalesce("_notices", F.array().cast("array<string>"))))
    return found.join(similar, "row", "left").select(
        "_kept.*", "n_words", "places", labels.alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices of every document, with the first and last phrase's place."""
    found = find_licenses(documents(spark, source, "doc_id", "text"), license_notices(spark), keep=["doc_id"])
    firsts = F.transform("places", lambda p: p.first)
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p.label)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(firsts).cast("long").alias("first_word"), F.array_max(firsts).cast("long").alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
