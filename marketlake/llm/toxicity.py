"""Toxicity scores from a counterfactual-regularised linear classifier.

The model reads the words of a text and the letter groups inside them. Where a
labelled text mentions a group of people, training also looks at the same text
with another group in its place and penalises any change of the score, so that
naming a group neither raises nor lowers it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import bounded_sample, documents, hash_fold
from marketlake.llm.linear import Ftrl

# Terms that name groups of people; terms of one line can stand in for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
WORD = re.compile(r"[^\W_]+")
FEATURES = 1 << 18


def words_of(text: str | None) -> set[str]:
    """The different words of a whole text, lower-cased."""
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """``words`` with each identity term replaced by the next one of its line."""
    follower = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
    return {follower.get(w, w) for w in words}


def word_features(word: str) -> list[int]:
    """Hashed features of one word: the word itself and its groups of four and five letters."""
    framed = f"^{word}$"
    parts = {framed} | {framed[i : i + n] for n in (4, 5) for i in range(len(framed) - n + 1)}
    return [crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts]


def _vector(words: set[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter((f for w in words for f in word_features(w)), dtype=np.int64)
    index, count = np.unique(ids, return_counts=True)
    return index.astype(np.int32), count.astype(np.float32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score_words(self, words: set[str], known: dict[str, float]) -> float:
        total = self.bias
        for w in words:
            s = known.get(w)
            if s is None:
                s = known[w] = float(self.weights[word_features(w)].sum())
            total += s
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(
    texts: list[str | None],
    toxic: list[int],
    counterfactual: float = 1.0,
    epochs: int = 4,
    l1: float = 3.0,
) -> ToxicityModel:
    """Train on labelled texts; ``counterfactual`` weighs the squared score change under a swap."""
    model = Ftrl(FEATURES, alpha=0.1, l1=l1, l2=1.0)
    rows = []
    for text, label in zip(texts, toxic, strict=True):
        words = words_of(text)
        other = swapped(words)
        index, count = _vector(words)
        change = None
        if other != words:
            theirs, their_count = _vector(other)
            both = np.union1d(index, theirs)
            delta = np.zeros(len(both))
            delta[np.searchsorted(both, index)] += count
            delta[np.searchsorted(both, theirs)] -= their_count
            change = both[delta != 0], delta[delta != 0]
        rows.append((np.append(index, np.int32(FEATURES)), np.append(count, np.float32(1)), float(label), change))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, count, label, change = rows[i]
            score = float(count @ model.weights(index)[:, 0])
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
            model.step(index, (error * count)[:, None])
            if change is not None and counterfactual:
                where, delta = change
                moved = float(delta @ model.weights(where)[:, 0])
                model.step(where, (counterfactual * 2 * moved * delta)[:, None])
    w = model.weights()[:, 0]
    return ToxicityModel(w[:-1].astype(np.float32), float(w[-1]))


def train(labelled: DataFrame, most_rows: int = 8_000, counterfactual: float = 1.0) -> ToxicityModel:
    """Train on the columns ``doc_id``, ``text`` and ``toxic``.

    The model is fitted on at most about ``most_rows`` rows, chosen by a hash of the id.
    Rows with a null label are left out; without any row every text scores 0.5.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sample = bounded_sample(rows, ["doc_id"], most_rows).select("doc_id", "text", "toxic").toPandas()
    sample = sample.assign(text=sample.text.fillna("")).sort_values(["doc_id", "text", "toxic"], na_position="first")
    return fit(sample.text.tolist(), sample.toxic.tolist(), counterfactual)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score between 0 and 1 of each whole text. Null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def score(batches: pd.Series) -> pd.Series:
        known: dict[str, float] = {}
        out = []
        for t in batches:
            if len(known) > 400_000:
                known.clear()
            out.append(model.score_words(words_of(t), known))
        return pd.Series(out, dtype="float64")

    return score(text)


def train_on_tables(spark: SparkSession, table_dir: str) -> ToxicityModel:
    """Train on the labelled documents of a table folder, without the held-out quarter of ids."""
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where(hash_fold(F.col("doc_id"), 4) != 2)
    return train(documents(spark, table_dir).select("doc_id", "text").join(labels, "doc_id"))


def score_documents(spark: SparkSession, table_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; ``held_out`` marks the ids that training never sees."""
    model = train_on_tables(spark, table_dir)
    return (
        documents(spark, table_dir)
        .select("doc_id", (hash_fold(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
