"""Toxicity scores by FTRL-proximal logistic regression over hashed features.

Features are the distinct word n-grams of a text: words, word stems, pairs of
neighbours, and pairs that skip a word.  FTRL-proximal learning gives every
weight its own rate and keeps most of them at exactly zero, so the fitted model
is a short list that each task can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.labels import held_out, training_rows
from streamflat.llm.tables import read_corpus, release_memory

HASH_BITS = 20
TRAINING_ROWS = 20_000  # most labelled texts that a model is fitted on
EPOCHS, REFINING_EPOCHS = 5, 25
MIN_TEXTS = 3  # training texts that must share a feature
ALPHA, BETA, L1, L2 = 3.0, 1.0, 10.0, 0.05
TOXIC = 0.7

WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
STEM_BYTES = (4, 5)
MIX = np.uint32(2654435761)


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, with repeats; none for a null or empty one."""
    words = WORDS.findall((text or "").lower().encode("utf-8", "surrogatepass"))
    one = np.fromiter(map(crc32, words), np.uint32, len(words))
    stems = [np.fromiter([crc32(word[:size], 1) for word in words], np.uint32, len(words)) for size in STEM_BYTES]
    hashes = np.concatenate([one, *stems, one[:-1] * MIX + one[1:], (one[:-2] * MIX + one[2:]) ^ MIX])
    return (hashes * MIX) >> np.uint32(32 - HASH_BITS)


def fit(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) by FTRL-proximal learning over the distinct
    features of every text.  `texts` is used up.

    Features of fewer than MIN_TEXTS texts are left out: most n-grams are rare,
    and would only memorise single texts.  After EPOCHS, only the weights that
    L1 left above zero are refined."""
    size = 1 << HASH_BITS
    held_by = np.zeros(size, np.int32)
    for found in texts:
        held_by[found] += 1
    shared = held_by >= MIN_TEXTS
    # Each text's features give way to the few shared ones at once, to save memory.
    for i, found in enumerate(texts):
        texts[i] = np.append(found[shared[found]], size).astype(np.int64)
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for epoch in range(EPOCHS + REFINING_EPOCHS):
        if epoch == EPOCHS:
            kept = weights(slice(None)) != 0
            texts = [at[kept[at]] for at in texts]
        for i in order.permutation(len(texts)):
            at = texts[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    return weights(slice(None))


def lessons(docs: DataFrame, labels: DataFrame, target: str, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """The training rows in one partition, in an order that doesn't depend on the
    input's.  Documents are read and joined in parallel; only these rows move."""
    rows = training_rows(docs, labels, target, most_rows).repartition(1)
    return rows.sortWithinPartitions("doc_id", "label", "text")


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most `most_rows` labelled texts, in one task of their own.

    `labels` holds doc_id and the 0/1 `target`; rows with a null target are left
    out.  Returns the dense weights; without any labelled text, all are zero.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, truth = [], []
        for batch in batches:
            found += [np.unique(features(text)) for text in batch["text"]]
            truth += batch["label"].tolist()
        weights = fit(found, np.array(truth))
        found.clear()
        release_memory()
        at = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": at, "weight": weights[at]})

    learned = lessons(docs, labels, target, most_rows).mapInPandas(run, "feature long, weight double").toPandas()
    weights = np.zeros((1 << HASH_BITS) + 1)
    weights[learned["feature"]] = learned["weight"]
    return weights


def scorer(weights: np.ndarray):
    """A column function from texts to scores between 0 and 1."""
    at = np.flatnonzero(weights).astype(np.int32)
    values = weights[at].astype(np.float32)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros((1 << HASH_BITS) + 1, np.float32)
        dense[at] = values
        for texts in batches:
            sums = np.empty(len(texts))
            for i, text in enumerate(texts):
                found = features(text)
                sums[i] = dense[np.unique(found[dense[found] != 0])].sum() + dense[-1]
            yield pd.Series(1 / (1 + np.exp(-sums)))

    return toxicity


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; those held out taught the model nothing."""
    docs = read_corpus(spark, base)
    score = scorer(train(docs, read_corpus(spark, base, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
