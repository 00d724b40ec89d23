"""Language identification: multinomial naive Bayes over hashed character n-grams.

Characters are hashed in runs of one to three. Training counts, per language,
how often each hash occurs in all labelled texts; the log-probability matrix
has a fixed number of hashes, so it is small whatever the corpus. Scoring sums,
for a batch of texts at a time, the matrix rows of all n-grams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNDETERMINED = "und"


def _ngrams(text: str) -> np.ndarray:
    """The hashes of the text's characters, pairs and triples."""
    one = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    one = one * np.uint32(0x9E3779B1)
    two = (one[1:] ^ (one[:-1] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[1:] ^ (two[:-1] >> np.uint32(9))) * np.uint32(0xC2B2AE35)
    return np.concatenate((one, two, three)) >> np.uint32(17)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            own = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own += np.bincount(_ngrams(text.as_py()), minlength=BUCKETS)
            texts[lang] = texts.get(lang, 0) + 1
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * (len(used) + 1), pa.string()),
            "bucket": pa.array(np.append(used, -1), pa.int32()),
            "n": pa.array(np.append(counts[used], texts[lang]), pa.int64()),
        })


@dataclass
class LanguageModel:
    """Log-probabilities of each n-gram hash (rows) in each language (columns), and of the languages."""

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
        names, scores = [], []
        for text, known in zip(texts, letters):
            if not known or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            counts = np.bincount(_ngrams(text.as_py()), minlength=BUCKETS)
            used = np.flatnonzero(counts)
            fit = self.log_prior + counts[used] @ self.log_likelihood[used]
            share = np.exp(fit - fit.max())
            best = int(fit.argmax())
            names.append(self.languages[best])
            scores.append(float(share[best] / share.sum()))
        return names, scores


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every text with a language; rows without text or language teach nothing.

    What reaches the driver is at most one number for each hash and language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(_counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    place = table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy(float)
    matrix, prior = np.full((BUCKETS, len(languages)), smoothing), np.ones(len(languages))
    matrix[bucket[bucket >= 0], place[bucket >= 0]] += n[bucket >= 0]
    prior[place[bucket < 0]] = n[bucket < 0]
    return LanguageModel(languages, np.log(matrix / matrix.sum(0)), np.log(prior / prior.sum()))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``_language``: struct of lang_pred and score (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language_of(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn("_language", language_of(F.col(text)))


def held_out(doc_id: str = "doc_id", fold: int = 1, folds: int = 3):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def identify(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the labelled documents and predict every document's language from its text.

    Returns doc_id, held_out, lang_pred and score. A null text, or one without
    letters, is ``und`` with score 0; so is every text if no document has a
    language. Only doc_id, text and lang of ``docs`` are read.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out(), F.lit(False)).alias("held_out"))
    model = train(rows.where(~F.col("held_out")))
    return predict(rows.drop("lang"), model).select("doc_id", "held_out", "_language.lang_pred", "_language.score")
