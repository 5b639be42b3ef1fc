"""Near-duplicate detection with SimHash fingerprints compared around anchor points.

Fingerprints within ``MAX_BITS`` = 3 differing bits are linked.  Cut in two halves, two
such fingerprints differ by at most one bit in one half.  There, the 2^26 codewords of
the [31, 26] Hamming code serve as anchors: every 31-bit string lies within one bit of
exactly one anchor (covering radius 1).  A fingerprint goes to every anchor within
radius + 1 bits, so both ends of a link meet at the anchor nearest to either of them,
and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.components import connected_components
from horizoncast.llm.rows import documents, stored, with_text_columns

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``: the 64-bit SimHash of the words' shingles as a long.

    A-Z is lower-cased and words end at ASCII white space.  A text with fewer words than
    a shingle is one shingle; a null or blank text has fingerprint 0.
    """
    return with_text_columns(docs, lambda texts: [[_fingerprint(t, shingle_words) for t in texts]],
                             "fingerprint bigint", text, keep)


def _near_anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for all anchors within two bits of the 31-bit strings ``half``."""
    syndrome = np.zeros_like(half)
    for i in range(1, 32):
        syndrome ^= np.where(half >> (i - 1) & 1, i, 0)
    rows = np.arange(len(half))
    found = [(rows, half ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0))]
    for i in range(1, 32):
        j = syndrome ^ i
        ok = (syndrome > 0) & (j > i)
        found.append((rows[ok], half[ok] ^ (1 << (i - 1)) ^ (1 << (j[ok] - 1))))
    return np.concatenate([r for r, _ in found]), np.concatenate([a for _, a in found])


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for which, shift in enumerate((0, 32)):
            rows, anchors = _near_anchors(prints >> shift & 0x7FFFFFFF)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors << 1 | which, pa.int64()), pa.array(prints[rows], pa.int64())],
                names=["anchor", "fingerprint"])


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value


def _group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one anchor as all its close pairs would.

    Each found fingerprint leaves the open set at once, so a large group of near copies
    costs little more than one pass over it.
    """
    links, rest = [], np.sort(prints)
    while len(rest):
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = _bits_apart(rest, front.pop()) <= max_bits
            if near.any():
                links += zip(rest[near].tolist(), repeat(int(root)))
                front += rest[near].tolist()
                rest = rest[~near]
    return links


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy()])
                whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            else:
                whole = len(anchors)
            starts = np.flatnonzero(np.diff(anchors[:whole], prepend=-1))
            sizes = np.diff(starts, append=whole)
            pairs = starts[sizes == 2]
            near = pairs[_bits_apart(prints[pairs], prints[pairs + 1]) <= max_bits]
            links = list(zip(prints[near].tolist(), prints[near + 1].tolist()))
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                links += _group_links(prints[s:s + n], max_bits)
            anchors, prints = anchors[whole:], prints[whole:]
            if links:
                links = np.unique(np.array(links, np.int64), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])
    return run


def _with_end(batches: Iterator) -> Iterator:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id): groups of documents linked by fingerprint.

    One row per input row.  ``component_id`` is the least id that links reach, itself
    included.  Exact copies share a fingerprint and count once in every comparison.
    Rows with a null id are grouped as well but never name a component that has another
    id.  ``max_bits`` may be 0 to 3: the anchors cover no greater distance.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    prints = stored(fingerprints(docs, text, shingle_words, [doc_id]), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    links = (firsts.select("fingerprint").mapInArrow(_cover, "anchor bigint, fingerprint bigint")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(max_bits), "a bigint, b bigint"))
    roots = connected_components(links).withColumnsRenamed({"node": "fingerprint"})
    groups = (firsts.join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    leaders = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(leaders, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(doc_id, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, source, "doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
