"""Removal of repeated passages: every byte of a 100-byte string that also starts earlier.

A 100-byte string is keyed by its anchor, the least hash among its 32-byte pieces.
Neighbouring strings mostly share their anchor, so a text falls into runs of positions,
about one per 35 bytes.  Where a whole run occurs again, all its strings repeat, and only
the run is compared.  Strings are compared one by one only in the first of several
different runs with one anchor, which is where a repeated passage begins or ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.rows import documents, scratch, stored

LENGTH = 100
PIECE = 32
GROUP = 1 << 20  # positions handled at once
MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _hashes(text: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes (a multiple of 4, 8 at least) from each position."""
    words = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)
    words = np.ascontiguousarray(words).view("<u8").ravel()
    total = np.zeros(len(text) - length + 1, np.uint64)
    for i, at in enumerate([*range(0, length - 8, 8), length - 8]):
        total = (total ^ words[at:at + len(total)]) * MIXERS[i % 4]
        total ^= total >> np.uint64(31)
    return total


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from two passes over blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _runs(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Runs of positions with one anchor: text number, start, size, anchor, hash of all strings, and whether it loops.

    The texts have ``length`` bytes at least.  A run loops if its anchor stands in it more
    than once, so that strings within the run may equal each other.
    """
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    pieces, names = _hashes(data, PIECE), _hashes(data, length)
    least = _least_ahead(pieces, length - PIECE + 1)
    edge = np.concatenate([[True], least[1:] != least[:-1]])
    edge[begins] = edge[ends[:-1] - length + 1] = True  # from there on, strings would cross the text's end
    starts = np.flatnonzero(edge)
    sizes = np.diff(starts, append=len(least))
    passed = ~edge & np.concatenate([[False], pieces[:len(least) - 1] == least[:-1]])
    weights = 2 * (np.arange(len(least)) - np.repeat(starts, sizes)) + 1
    content = np.add.reduceat(names * weights.astype(np.uint64), starts)
    text = np.searchsorted(begins, starts, "right") - 1
    columns = text, starts - begins[text], sizes, least[starts].view(np.int64), content.view(np.int64), np.logical_or.reduceat(passed, starts)
    within = starts + length <= ends[text]
    return [c[within] for c in columns]


def _groups(rows: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[list[tuple]]:
    """Rows in lists of about ``GROUP`` positions, to bound memory."""
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += size(row)
        if held >= GROUP:
            yield group
            group, held = [], 0
    if group:
        yield group


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() if pa.types.is_primitive(c.type) else (v.as_py() for v in c)
                                                      for c in batch.columns)))


def _find_runs(length: int, bits: int):
    """From rows (doc, text) to one row per run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_rows(batches), lambda row: len(row[1])):
            docs, texts = zip(*group)
            text, start, *columns = _runs(texts, length)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in ((np.array(docs)[text] << bits) + start, *columns)],
                                             names=["place", "size", "anchor", "content", "loops"])
    return run


def _firsts(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct name with its least place, and all other places; a place given twice counts once."""
    order = np.lexsort((places, names))
    names, places = names[order], places[order]
    once = np.concatenate([[True], (names[1:] != names[:-1]) | (places[1:] != places[:-1])])[:len(names)]
    names, places = names[once], places[once]
    new = np.concatenate([[True], names[1:] != names[:-1]])[:len(names)]
    return names[new], places[new], places[~new]


def _name_strings(length: int, bits: int, buckets: int):
    """From rows (doc, text, places, sizes) to the strings at these places, dealt into buckets by their hash.

    Of equal strings only the first goes to its bucket.  The others are known as repeats and
    go to any one bucket, so that no bucket gets more of them as the texts grow in number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_rows(batches), lambda row: sum(row[3])):
            names, places = [], []
            for doc, text, first, size in group:
                first, size = np.array(first), np.array(size)
                places.append(np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()))
                names.append(_hashes(text, length)[places[-1] - (doc << bits)])
            names, places, repeats = _firsts(np.concatenate(names), np.concatenate(places))
            bucket = (names % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, cuts = np.unique(bucket[order], return_index=True)
            parts = [np.split(c[order], cuts[1:]) for c in (names.view(np.int64), places)]
            anywhere = crc32(repeats[:1].tobytes()) % buckets
            columns = [*parts[0], []], [*parts[1], []], [*[[]] * len(found), repeats]
            yield pa.RecordBatch.from_arrays([pa.array([*found, anywhere]), *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
                                             names=["bucket", "names", "places", "repeats"])
    return run


def _repeats_of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    found = _firsts(np.concatenate([*rows.names]), np.concatenate([*rows.places]))[2]
    return pd.DataFrame({"place": np.concatenate([found, *rows.repeats]).astype(np.int64)})


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows (key, doc): the distinct keys numbered in their order."""
    ordered = stored(docs.select("key").distinct().sort("key").withColumn("at", F.monotonically_increasing_id()), "order")
    part = F.shiftright("at", 33)
    sizes = dict(ordered.groupBy(part.cast("int")).count().collect())  # one number per partition
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
    return ordered.select("key", (F.get(F.lit(before).cast("array<bigint>"), part.cast("int")) + F.col("at") % (1 << 33)).alias("doc"))


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (key, starts, sizes): ranges of positions where a string of ``length`` bytes starts that also starts earlier.

    ``docs`` has an orderable ``key``, unique up to copies of a row, and a binary ``text``.
    A place is one number, the document's followed by the position in ``bits`` bits.
    """
    numbers = _numbered(docs)
    bits = (docs.agg(F.max(F.octet_length("text"))).first()[0] or 0).bit_length()
    texts = docs.where(F.octet_length("text") >= length).join(numbers, "key").select("doc", "text")
    with scratch(docs.sparkSession) as keep:
        runs = keep(texts.mapInArrow(_find_runs(length, bits), "place bigint, size bigint, anchor bigint, content bigint, loops boolean"), "runs")
        contents = keep(runs.groupBy("anchor", "content").agg(
            F.min("place").alias("first"), F.min("size").alias("size"), F.count("*").alias("n"), F.max("loops").alias("loops")), "contents")
        again = contents.where("n > 1").select("anchor", "content", "first")
        copies = stored(runs.drop("loops").join(again, ["anchor", "content"]).where("place > first").select("place", "size"), "copies")
        unlike = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
        ranges = stored(contents.join(unlike, "anchor", "left_semi").select("first", "size"), "ranges")
    buckets = 1 + (ranges.agg(F.sum("size")).first()[0] or 0) // GROUP
    of_doc = ranges.groupBy(F.shiftright("first", bits).alias("doc")).agg(F.collect_list(F.struct("first", "size")).alias("ranges"))
    strings = texts.join(of_doc, "doc").select("doc", "text", "ranges.first", "ranges.size").mapInArrow(
        _name_strings(length, bits, buckets), "bucket bigint, names array<bigint>, places array<bigint>, repeats array<bigint>")
    single = stored(strings.groupBy("bucket").applyInPandas(_repeats_of_bucket, "place bigint"), "strings")

    found = copies.union(single.withColumn("size", F.lit(1).cast("long"))).groupBy(F.shiftright("place", bits).alias("doc")).agg(
        F.array_sort(F.collect_set(F.struct((F.col("place") % (1 << bits)).alias("start"), "size"))).alias("ranges"))
    found = found.join(numbers, "doc").select("key", F.col("ranges.start").alias("starts"), F.col("ranges.size").alias("sizes"))
    return stored(found, "repeats")


def _kept(text: bytes, starts: list[int], sizes: list[int], length: int) -> tuple[bytes, int]:
    """The text without the bytes that the repeated strings cover, and the number of removed runs."""
    kept, runs, end = [], 0, 0
    for start, size in zip(starts, sizes):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = start + size - 1 + length
    return b"".join([*kept, text[end:]]), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Rows (id, n_bytes, n_removed, n_spans, kept): every text without its repeated passages.

    Texts are compared as UTF-8 bytes in the order of their ids, null first, and never
    across their ends; a null text is empty.  Rows that are equal in id and text count as
    one, so neither is a repeat of the other.  ``kept`` holds the remaining bytes.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(body).alias("hash")).alias("key"), body.alias("text"))
    joined = keyed.join(repeated_starts(keyed, length), "key", "left").select(F.col("key.id").alias(doc_id), "text", "starts", "sizes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ranges = (batch.column(i).to_pylist() for i in (2, 3))
            parts = [_kept(t, starts or [], sizes or [], length) for t, starts, sizes in zip(texts, *ranges)]
            columns = [[len(t) for t in texts], [len(t) - len(k) for t, (k, _) in zip(texts, parts)], [r for _, r in parts]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array([k for k, _ in parts], pa.binary())],
                names=[doc_id, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return joined.mapInArrow(run, f"`{doc_id}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What the removal of repeated passages takes from every document."""
    found = remove_repeats(documents(spark, source, "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
