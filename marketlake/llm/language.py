"""Language identification by sparse multinomial logistic regression on letter groups.

Texts become TF-IDF vectors over hashed groups of one to three characters. The document
frequencies cover the whole training table. The weights are trained with
follow-the-regularised-leader steps under elastic-net penalties on a bounded sample,
and a temperature fitted on texts kept apart turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import bounded_sample, documents, hash_fold
from marketlake.llm.linear import Ftrl

BUCKETS = 1 << 15
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed group of one to three characters occurs in the whole lower-cased text."""
    one = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    two = one[:-1] * np.uint32(0x01000193) + one[1:]
    three = two[:-1] * np.uint32(0x01000193) + one[2:]
    out = np.zeros(BUCKETS, dtype=np.int64)
    for size, codes in ((1, one), (2, two), (3, three)):
        out += np.bincount((codes * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(17), minlength=BUCKETS)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = gram_counts(text)
        index = np.flatnonzero(counts)
        value = np.log1p(counts[index]) * self.idf[index]
        return index, value / max(float(np.sqrt(value @ value)), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        index, value = self.vector(text)
        z = (value @ self.weights[index] + self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and how many of them hold each hashed group, counted over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += gram_counts(text.as_py()) > 0
                total += 1
        seen[-1] = total
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["bucket", "texts"])

    counted = texts.select("text").mapInArrow(count, "bucket long, texts long")
    rows = counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    for r in rows:
        out[r.bucket] = r.texts
    return int(out[-1]), out[:-1]


def fit(texts: list[str], langs: list[str], total: int, seen: np.ndarray, epochs: int = 2) -> LanguageModel:
    """Train on labelled texts; every tenth text is kept for the temperature."""
    languages = sorted(set(langs))
    idf = np.log((1 + total) / (1 + seen)) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    if len(languages) < 2:
        return model
    learner = Ftrl(BUCKETS, len(languages), alpha=1.0, l1=0.02, l2=0.01)
    vectors = [model.vector(t) for t in texts]
    target = np.searchsorted(languages, langs)
    kept = [i for i in range(len(texts)) if i % 10 == 9]
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation([i for i in range(len(texts)) if i % 10 != 9]):
            index, value = np.append(vectors[i][0], BUCKETS), np.append(vectors[i][1], 1.0)
            z = value @ learner.weights(index)
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            learner.step(index, value[:, None] * p)
    w = learner.weights()
    model.weights, model.bias = w[:-1], w[-1]
    if kept:
        z = np.array([vectors[i][1] @ model.weights[vectors[i][0]] + model.bias for i in kept])

        def loss(temperature: float) -> float:
            s = z / temperature
            s -= s.max(axis=1, keepdims=True)
            return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(kept)), target[kept]]).mean())

        model.temperature = min(np.geomspace(0.05, 5, 60).tolist(), key=loss)
    return model


def train(labelled: DataFrame, most_rows: int = 8_000) -> LanguageModel:
    """Train on the columns ``doc_id``, ``text`` and ``lang``; rows with a null text or lang are left out.

    Document frequencies cover all rows; the weights are fitted on about ``most_rows`` of them at most.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    total, seen = document_frequencies(rows)
    sample = bounded_sample(rows, ["doc_id"], most_rows).toPandas().sort_values(["doc_id", "text", "lang"], na_position="first")
    return fit(sample.text.tolist(), sample.lang.tolist(), total, seen)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of the likeliest language of each whole text and its probability.

    Texts that are null or have no letter, and all texts if no language was learned, get ``und``
    with a score of 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if not t or not model.languages or not any(map(str.isalpha, t)):
                out.append((UNKNOWN, 0.0))
                continue
            p = model.probabilities(t)
            best = int(p.argmax())
            out.append((model.languages[best], float(p[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)


def identify_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the language of every document; ``held_out`` marks the ids that training never sees."""
    docs = documents(spark, table_dir)
    fold = hash_fold(F.col("doc_id"), 5)
    model = train(docs.where(fold != 0))
    found = docs.select("doc_id", (fold == 0).alias("held_out"), predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
