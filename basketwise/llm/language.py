"""Language identification with a sparse linear model over character n-grams.

Features are TF-IDF weights of hashed character 1- to 3-grams; document
frequencies cover all training documents.  A multinomial logistic regression is
fitted by follow-the-regularised-leader with L1 and L2 penalties on at most
``SAMPLE_PER_LANGUAGE`` documents of each language, and a held-back part of the
sample sets the temperature that turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import documents, fold

FEATURES = 1 << 16
SAMPLE_PER_LANGUAGE = 1000
UNDECIDED = "und"
MIN_SCORE = 0.4

ALPHA, BETA = 0.3, 1.0  # learning rate
L1, L2 = 1e-3, 1e-4
PASSES = 3


def grams(text: str) -> np.ndarray:
    """Hashed 1- to 3-grams of the lower-cased text, repeats included."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    two = c[:-1] * np.uint64(0x9E3779B1) + c[1:]
    three = two[:-1] * np.uint64(0x85EBCA77) + c[2:]
    spread = np.concatenate([c, two + np.uint64(1 << 33), three + np.uint64(1 << 34)]) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(48)).astype(np.int64)


def has_letter(text: str) -> bool:
    return text.lower() != text.upper() or any(ch.isalpha() for ch in text)


@dataclass
class LanguageModel:
    """``weights`` (features by languages) already hold the IDF factor."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        found = grams(text)
        return self.weights[found].sum(axis=0) / len(found) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNDECIDED, 0.0
        p = softmax(self.scores(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each of the ``FEATURES`` hashed n-grams occurs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                df += np.bincount(grams(text.as_py() or ""), minlength=FEATURES) > 0
        seen = np.flatnonzero(df)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(seen), "n": pa.array(df[seen])})

    counts = docs.select("text").mapInArrow(work, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(FEATURES)
    df[counts["feature"]] = counts["n"]
    return df


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal over ``(features, values)`` rows."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            at, x = np.append(at, FEATURES), np.append(x, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[at] + g**2) - np.sqrt(n[at])) / ALPHA
            z[at] += g - step * w
            n[at] += g**2
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs`` with their ``lang``; rows without one are not learned from.

    Document frequencies come from all these documents, the weights from at
    most ``per_language`` of each language, picked by a hash of text and id.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("pick"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).toPandas()  # one row per language, like the model
    total = int(sizes["size"].sum())
    if not total:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0))
    idf = np.log((1 + total) / (1 + document_frequencies(known))) + 1
    order = Window.partitionBy("lang").orderBy("pick")
    # A language's lowest hashes alone are ranked: about twice as many as are
    # wanted, however many documents it has.
    kept = np.minimum(1.0, (2 * per_language + 100) / sizes["size"])
    sizes["bound"] = [min(2**63 - 1, int(k * 2**64) - 2**63) for k in kept]
    bounds = known.sparkSession.createDataFrame(sizes[["lang", "bound"]], "lang string, bound bigint")
    low = known.select("lang", "pick").join(F.broadcast(bounds), "lang").where("pick <= bound")
    picked = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # The sample's ids are few by construction; its texts are looked up by them.
    sample = known.join(F.broadcast(picked.select("pick").distinct()), "pick").select("lang", "text", "pick")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(grams(t.as_py()), return_counts=True) for t in batch["text"]]
            columns = {"features": pa.array([f.astype("i4") for f, _ in found], pa.list_(pa.int32())), "counts": pa.array([c.astype("i4") for _, c in found], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "pick": batch["pick"], **columns})

    rows = sample.mapInArrow(work, "lang string, pick bigint, features array<int>, counts array<int>").toPandas()
    rows = rows.drop_duplicates("pick").sort_values("pick", ignore_index=True)
    languages = sorted(rows["lang"].unique())
    labels = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    # Values reach the learner scaled up, so that its penalties stay small beside them.
    scale = np.sqrt(FEATURES)
    found = [(np.array(f), np.array(c)) for f, c in zip(rows["features"], rows["counts"], strict=True)]
    vectors = [(f, scale * idf[f] * c / c.sum() / idf.mean()) for f, c in found]
    held = np.arange(len(vectors)) % 5 == 0 if len(vectors) >= 20 else np.zeros(len(vectors), bool)
    learn = np.flatnonzero(~held)
    weights, bias = train_ftrl([vectors[i] for i in learn], labels[learn], len(languages))
    temperature = 1.0
    if held.any():
        scores = np.array([x @ weights[f] + bias for f, x in (vectors[i] for i in np.flatnonzero(held))])
        choices = np.geomspace(0.1, 20, 60)
        loss = [-np.log(softmax(scores / t)[np.arange(len(scores)), labels[held]] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return LanguageModel(languages, weights * (scale * idf / idf.mean())[:, None], bias, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row as ``row`` with ``lang_pred`` and ``score``.

    A null text and one without any letter are ``und`` with score 0, as is
    everything if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predict(text).alias("p")).select("row", "p.lang_pred", "p.score")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those whose language stays undecided: no letters, or a
    score below ``min_score``."""
    model = fit_languages(docs)
    return predict_languages(docs, model).where((F.col("lang_pred") != UNDECIDED) & (F.col("score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; four fifths are learned from."""
    docs = documents(spark, data_dir)
    model = fit_languages(docs.where(fold(5) != 0))
    return predict_languages(docs.select("doc_id", "text"), model).select("row.doc_id", (fold(5, "row.doc_id") == 0).alias("held_out"), "lang_pred", "score")
