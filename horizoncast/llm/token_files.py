"""Token ids in ORC files, sorted by document id.

ORC stores the ids with integer run-length encoding in independent stripes, which tasks
read in parallel.  Row indexes and Bloom filters on the document id let a reader skip
stripes and row groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.bpe import read_description
from horizoncast.llm.rows import documents, with_text_columns
from horizoncast.llm.units import ragged, worker_codes
from horizoncast.session import run_dir, shared_dir

END_ID = 2
ROWS_PER_INDEX = 1000
UNITS_AT_ONCE = 10_000
PLAIN_UNIT = r"(?s)^ .*[^\s\p{Z}\x0b\x1c-\x1f\x{85}]\z"  # a blank first, no white space last


def _library_encoder(description: str):
    """Encodes lists of units with the tokenizers library: many joined to one text, which is then cut by token length.

    Only units that start with a blank and end in another character are joined: no token crosses from one into the
    next.  Should a token still do so, that text's units are encoded one by one.
    """
    import os
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        lengths[number] = len(token)  # one character stands for one byte
    for number, token in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())

    def one_by_one(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())

    def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.cumsum(pc.binary_length(pa.array(texts, pa.string())).to_numpy().astype(np.int64))
        token_ends = np.cumsum(lengths[ids])
        last = np.searchsorted(token_ends, ends)
        if last[-1] >= len(ids) or (token_ends[last] != ends).any():
            return one_by_one(texts)
        return np.diff(last, prepend=-1), ids

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(pa.array(texts, pa.large_string()), PLAIN_UNIT).to_numpy(zero_copy_only=False)
        sizes, starts, ids, count = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [], 0
        for rows, how in ((np.flatnonzero(plain), joined), (np.flatnonzero(~plain), one_by_one)):
            for at in range(0, len(rows), UNITS_AT_ONCE):
                part = rows[at:at + UNITS_AT_ONCE]
                sizes[part], found = how([texts[i] for i in part])
                starts[part] = count + np.cumsum(sizes[part]) - sizes[part]
                ids.append(found)
                count += len(found)
        return sizes, ragged(np.concatenate([np.empty(0, np.int64), *ids]), starts, sizes)
    return encode


class _Encode:
    """Ids of one sorted partition, with the running count of ids before each document."""

    def __init__(self, description: str, end_id: int):
        self.description, self.end_id, self.before = description, end_id, 0

    def __call__(self, texts: list[bytes | None]) -> list:
        codes = worker_codes(("library", self.description), lambda: _library_encoder(self.description))
        counts, ids = codes([(t or b"").decode("utf-8", "replace") for t in texts])
        ids = np.insert(ids, np.cumsum(counts), self.end_id).astype(np.int32)
        ends = np.cumsum(counts + 1)
        starts = self.before + ends - counts - 1
        self.before += int(ends[-1])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
        return [np.full(len(texts), TaskContext.get().partitionId()), starts, counts + 1, lists]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write each document's ids, closed by ``end_id``, to new ORC files in ``path``.

    Columns: the id, ``part`` (number of the range of ids a file holds), ``part_start``
    (ids before the document in its part), ``n_tokens`` and ``token_ids``.  Files, and
    rows in them, ascend by document id; null ids come first, equal ids in any order.
    """
    sorted_docs = (docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id))
    encoded = with_text_columns(sorted_docs, _Encode(read_description(tokenizer), end_id),
                                "part int, part_start bigint, n_tokens bigint, token_ids array<int>",
                                text, keep=[doc_id])
    (encoded.write.option("orc.bloom.filter.columns", doc_id).option("orc.row.index.stride", ROWS_PER_INDEX)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None,
                     doc_id: str = "doc_id") -> DataFrame:
    """The documents of token files, or only those of ``doc_ids``, found through the indexes.

    ``start`` is the number of ids of all documents before each one.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).orderBy("part").collect()  # a row per file
    ends = np.cumsum([0, *(r["size"] for r in sizes)])
    bases = spark.createDataFrame([(r["part"], int(b)) for r, b in zip(sizes, ends)], "part int, base bigint")
    if doc_ids is not None:
        rows = rows.where(F.col(doc_id).isin(list(doc_ids)))
    return (rows.join(F.broadcast(bases), "part")
            .select(doc_id, (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"))


def _checksums(batches):
    for batch in batches:
        lists = batch.column(3)
        values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    path = run_dir(spark, f"{shared_dir(spark)}/llm", "tokens")
    write_token_files(documents(spark, source, "doc_id", "text"), path)
    return (read_token_files(spark, path)
            .mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
