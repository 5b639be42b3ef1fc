"""Language identification with averaged hashed subword embeddings and a linear softmax.

Every run of three and of four bytes in a text is hashed to a row of an embedding table.
The rows' average goes through a linear softmax over the languages.  Embeddings and
softmax are trained together by stochastic gradient descent in numpy, on a bounded
sample of labelled texts.  A part of the sample is held back to calibrate the scores and
to choose the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.rows import documents, with_text_columns

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 8
SAMPLE_PER_LANGUAGE = 600
EPOCHS = 12
# Lower case, and anything of ASCII but letters as one kind of gap.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(first position of each text, hashed three- and four-byte run at every position)."""
    flat = b"".join(b" " + t.translate(FOLD) + b"   " for t in texts)
    raw = np.frombuffer(flat + b"   ", np.uint8).astype(np.uint32)
    three = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16
    four = three | raw[3:] << 24
    codes = np.stack([three * np.uint32(2654435761) >> 16, (four ^ four >> 15) * np.uint32(2246822519) >> 16])
    return np.cumsum([0] + [len(t) + 4 for t in texts[:-1]]), codes


@dataclass
class LanguageModel:
    """Languages, each hashed subword's contribution to their scores, and the calibration."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages: embeddings times softmax weights
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        starts, codes = _subwords(texts)
        sizes = np.diff(starts, append=codes.shape[1])
        total = [sum(np.add.reduceat(w[c], starts, dtype=np.float64) for c in codes) for w in self.weights.T.copy()]
        return np.stack(total, axis=1) / (2 * sizes[:, None]) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        z = self.sharpness * self.logits(texts)
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def fit(texts: list[bytes], labels: list[str], seed: int = 42, reject_share: float = 0.001) -> LanguageModel:
    """Train on the texts, with every fifth one held back for calibration.

    The rejection score is set so that at most ``reject_share`` of the held-back texts
    that the model gets right would be rejected.
    """
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages or [UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    features = []
    for text in texts:
        bucket, count = np.unique(_subwords([text])[1].astype(np.int64), return_counts=True)
        features.append((bucket, (count / count.sum()).astype(np.float32)))
    order = rng.permutation(len(texts))
    held, train = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)  # a subword never seen adds nothing
    softmax = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        step = 20.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(train):
            bucket, share = features[i]
            mean = share @ embeddings[bucket]
            z = mean @ softmax + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = softmax @ error
            softmax -= 0.05 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            embeddings[bucket] -= step * share[:, None] * back
    model = LanguageModel(languages, embeddings @ softmax, bias.astype(np.float64))
    logits, truth = model.logits([texts[i] for i in held]), target[held]

    def loss(sharpness: float) -> float:
        z = sharpness * logits
        top = z.max(axis=1)
        return float(np.mean(top + np.log(np.exp(z - top[:, None]).sum(axis=1)) - z[np.arange(len(z)), truth]))

    model.sharpness = min((float(s) for s in 2.0 ** np.arange(-3, 4.1, 0.25)), key=loss)
    scores = model.scores([texts[i] for i in held])
    right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
    if len(right):
        model.least_score = min(0.5, float(np.quantile(right, reject_share, method="lower")))
    return model


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` labelled rows of each language, chosen by a hash of the text.

    The sample's size does not grow with the table.  Rows without text or label are not used.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # a row per language
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("label") == language, per_language / count).otherwise(share)
    sample = sorted((r["text"], r["label"]) for r in rows.where(place < share).limit(3 * per_language * max(1, len(counts))).collect())
    return fit([t.encode() for t, _ in sample], [x for _, x in sample])


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated ``score`` and ``accepted``.

    A null text, or one without any letter, is ``und`` with score 0 and not accepted; so
    is, with its best language, a text whose score is under the model's rejection score.
    """
    def compute(texts: list[bytes | None]) -> list:
        known = [t is not None and _has_letter(t) for t in texts]
        scores = model.scores([t or b"" for t in texts])
        best, score = scores.argmax(axis=1), scores.max(axis=1) * known
        return [[model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score,
                np.array(known) & (score >= model.least_score)]

    return with_text_columns(docs, compute, "lang_pred string, score double, accepted boolean", text, keep)


def held_out(doc_id: str = "doc_id"):
    """True for the third of all documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, by a model that learned from two thirds of them."""
    model = train_language_model(documents(spark, source, "doc_id", "text", "lang").where(~held_out()))
    found = identify_language(documents(spark, source, "doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
