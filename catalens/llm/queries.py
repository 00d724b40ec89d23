"""Ready-to-run corpus jobs: each takes (spark, folder holding the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from catalens.llm import (
    byte_bpe,
    divergence,
    exact_dedup,
    language,
    language_model,
    near_duplicates,
    packing,
    prefix_trie,
    private_data,
    repeats,
    sharding,
    tree_bpe,
    vectors,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return byte_bpe.round_trip_digests(_documents(spark, root), _vocabulary("byte_bpe_50k.tiktoken", tokenizers))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, a third of them held out from training."""
    return language.identify(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces placed in training sequences of 1024 tokens."""
    return packing.pack(_documents(spark, root), _vocabulary("byte_bpe_50k.json", tokenizers))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of at least 85% common four-word shingles."""
    return near_duplicates.near_duplicate_groups(_documents(spark, root), width=4, percent=85)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a hierarchical language model and under unigrams."""
    return language_model.score_documents(_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that also stand in other documents."""
    return repeats.repeated_passages(_documents(spark, root))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, places and a digest of the places."""
    return private_data.report(_documents(spark, root))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings grouped by links of cosine 0.95 or more."""
    return vectors.similar_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_dedup.exact_copies(_documents(spark, root))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards, and where they would lie with 17."""
    return sharding.deal(_documents(spark, root), 16)


def tree_bpe_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids by halves and decoded again, as digests of both."""
    return tree_bpe.round_trip_digests(_documents(spark, root), _vocabulary("byte_bpe_50k.json", tokenizers))


def shared_beginnings_of_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every beginning of the conversations, how many share it and what storing it once saves."""
    return prefix_trie.shared_beginnings(spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set each apart."""
    return divergence.source_divergences(_documents(spark, root))
