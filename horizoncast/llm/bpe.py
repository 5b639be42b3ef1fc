"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Every round looks up the merge rank
of each neighbouring pair by binary search over the sorted pair keys, merges each word's
lowest-ranked pair wherever it occurs in the word, and ends when no pair can merge.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from horizoncast.llm.rows import documents, with_text_columns
from horizoncast.llm.units import ragged, worker_codes

VOCABULARY = "byte_bpe_50k.json"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeModel:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, description: str):
        parts = json.loads(description)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = {text.encode(): i for text, i in special.items()}
        self.split = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)
        size = 1 + max([*vocabulary.values(), *special.values()])
        self.size = size
        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for text, i in self.special.items():
            self.token_bytes[i] = text
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] * size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids): the merge rounds over many words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_word, done_symbols = [], []
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(word))
            if (lowest == NEVER).any():  # finished words leave
                over = np.repeat(lowest == NEVER, lengths)
                done_word.append(word[over])
                done_symbols.append(symbols[over])
                symbols, word, rank = symbols[~over], word[~over], rank[~over]
                lengths, lowest = lengths[lowest < NEVER], lowest[lowest < NEVER]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            if len(hit) > 1:  # in a run such as "aaa" every second pair merges, from the left
                run = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            now = hit - np.arange(len(hit))
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            rank[now] = NEVER
            changed = np.concatenate([now, now[now > 0] - 1])
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (done_word, done_symbols))
        order = np.argsort(word, kind="stable")
        return np.bincount(word, minlength=len(words)), symbols[order]

    def _pieces(self, text: str) -> list[bytes]:
        """Words of a text that merge on their own; special tokens stand alone."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text.encode()]
        found, at = [], 0
        for m in self.split.finditer(text) if self.split else ():
            found += [w.encode() for w in self.words.findall(text[at:m.start()])] + [m.group().encode()]
            at = m.end()
        return found + [w.encode() for w in self.words.findall(text[at:])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids)."""
        pieces = [self._pieces(t) for t in texts]
        flat = [p for found in pieces for p in found]
        distinct = dict.fromkeys(flat)
        special = [p for p in distinct if p in self.special]
        plain = [p for p in distinct if p not in self.special]
        sizes, ids = self.merge(plain)
        sizes = np.concatenate([sizes, np.ones(len(special), np.int64)])
        ids = np.concatenate([ids, np.array([self.special[p] for p in special], np.int64)])
        at = dict(zip([*plain, *special], range(len(distinct))))
        codes = np.fromiter(map(at.__getitem__, flat), np.int64, len(flat))
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum([len(p) for p in pieces], dtype=np.int64)]
        return np.diff(ends, prepend=0), ragged(ids, (np.cumsum(sizes) - sizes)[codes], sizes[codes])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_description(path: str | None) -> str:
    """The tokenizer file's content; by default that of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: the BPE ids of each whole text; a null text has none.

    ``tokenizer`` is a local tokenizer file; its content travels with the job.  With
    ``decode``, ``decoded`` holds the text that the ids decode to.
    """
    description = read_description(tokenizer)

    def compute(texts: list[bytes | None]) -> list:
        codes = worker_codes(("merge rounds", description), lambda: BpeModel(description).encode)
        counts, ids = codes([(t or b"").decode("utf-8", "replace") for t in texts])
        parts = np.split(ids, np.cumsum(counts)[:-1])
        if not decode:
            return [parts]
        model = codes.encode.__self__
        return [parts, [model.decode(p) for p in parts]]

    return with_text_columns(docs, compute, "token_ids array<int>" + ", decoded string" * decode, text, keep)


def token_digests(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the number and SHA-256 of each text's ids, and of the text they decode to.

    Ids are hashed as little-endian unsigned 32-bit numbers.
    """
    description = read_description(tokenizer)

    def compute(texts: list[bytes | None]) -> list:
        codes = worker_codes(("merge rounds", description), lambda: BpeModel(description).encode)
        counts, ids = codes([(t or b"").decode("utf-8", "replace") for t in texts])
        model, parts = codes.encode.__self__, np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
        return [counts, [hashlib.sha256(p.tobytes()).hexdigest() for p in parts],
                [hashlib.sha256(model.decode(p).encode()).hexdigest() for p in parts]]

    return with_text_columns(docs, compute, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", text, keep)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return token_digests(documents(spark, source, "doc_id", "text"), keep=["doc_id"])
