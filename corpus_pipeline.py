"""Corpus preparation from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, source folder) and returns what it keeps.  Between stages
the documents are written as Parquet and read again, so a lost executor costs at most
the stage that runs.  ``docs`` has the columns of the ``documents`` table: doc_id, text,
lang, source, n_chars; further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.bpe import encode_texts
from horizoncast.llm.decontaminate import benchmark_items, find_passages, judge
from horizoncast.llm.language import held_out, identify_language, train_language_model
from horizoncast.llm.personal import redact
from horizoncast.llm.rows import documents, stored
from horizoncast.llm.simhash import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose language is recognised; the prediction fills a missing ``lang``.

    Null texts, texts without letters and texts with a score under the model's rejection
    score go.
    """
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs, model).where("accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The document with the least id of every group of near duplicates.

    Rows with equal ids are one document and stay or go together; rows without id stay.
    """
    copies = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents of which less than 5 percent of the words repeat benchmark passages."""
    return judge(find_passages(docs, benchmark_items(spark, source))).where("not contaminated").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind in brackets."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents with ``token_ids``, their number, and as ``text`` what the ids decode to."""
    encoded = encode_texts(docs, decode=True).withColumn("text", F.col("decoded")).drop("decoded")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source folder."""
    docs = documents(spark, source, "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
