"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder with the tables) and works on all that
the stage before it kept; ``run`` writes every stage's result and reads it back
for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalens.llm import exact_dedup, language, near_duplicates, packing, private_data
from catalens.llm.common import join_some
from catalens.session import intermediates_removed, materialize, work_dir, write_table

#: Languages that training wants; texts in any other language that the labels teach are dropped.
LANGUAGES = ("de", "en", "es", "fr")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = materialize(dropped.select("doc_id"), "dropped")
    return join_some(docs, ids, "doc_id", docs.count(), "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of LANGUAGES; without labels to learn from, every text with a letter."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.predict(docs, model).where(F.col("_language.lang_pred").isin(*LANGUAGES)).select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_copies(docs).where("not kept"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs, width=5, percent=80).where("component_id != doc_id"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in every text."""
    clean = private_data.redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and place them in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("equal texts", one_of_equal_texts),
    ("near-duplicates", one_of_near_duplicates),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the placed token pieces.

    Null, empty and letterless texts go at the first stage; an empty table
    passes all stages and has no pieces. ``doc_id`` holds distinct integers.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        target = work_dir(spark, name.replace(" ", "-"))
        with intermediates_removed(spark):
            docs = write_table(stage(spark, docs, sf_dir), target)
    return docs
