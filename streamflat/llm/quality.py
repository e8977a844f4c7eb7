"""Text quality from trusted good texts and unlabelled ones.

No text labelled bad is needed: with the share of good texts among all (the
class prior), the risk of calling a bad text good follows from the unlabelled
texts less their good part.  The prior too is estimated from these two sets.  That estimate may fall below zero when
a flexible model overfits; the non-negative estimator then steps the other way.
The model is a small neural network over the shape of a text.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.labels import held_out, training_rows
from streamflat.llm.tables import read_corpus

TRAINING_ROWS = 20_000  # most trusted texts, and most unlabelled texts, that a model is fitted on
HIDDEN = 12
STEPS = 1500
RATE = 0.01
GOOD = 0.5

SHAPE = ["capitals", "digits", "full_stops", "other_marks", "symbols", "controls",
         "repeated_neighbours", "repeated_lines", "word_length"]
_BYTES = np.arange(256)
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "full_stops": np.isin(_BYTES, list(b".,;:'\"-")),
    "other_marks": np.isin(_BYTES, list(b"!?()/")),
    "symbols": np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{|}~")),
    "controls": (_BYTES < 32) & (_BYTES != 10),
}
_KIND_OF_BYTE = np.stack([*_KINDS.values()], axis=1).astype(np.float64)


def shape(text: str | None) -> np.ndarray:
    """The features named in SHAPE, each about 0 to 1 and independent of the
    text's length and language.  All are 0 for a text without words."""
    content = (text or "").encode("utf-8", "surrogatepass")
    words = content.split()
    if not words:
        return np.zeros(len(SHAPE))
    kinds = np.bincount(np.frombuffer(content, np.uint8), minlength=256) @ _KIND_OF_BYTE
    lines = [line for line in content.split(b"\n") if line]
    letters = sum(map(len, words))
    return np.array([
        *np.minimum(1, kinds / [letters, letters, len(words), len(words), len(words), len(words)]),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        min(1, letters / len(words) / 20),
    ])


@dataclass
class Network:
    """One hidden layer; positive outputs mean a good text."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.parameters[0] + self.parameters[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher is better."""
        return _sigmoid(self.hidden(x) @ self.parameters[2] + self.parameters[3])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Network:
    """Minimise the non-negative unbiased risk by Adam.

    The loss of a text is its distance from the right score.  It is bounded, so
    a prior that is slightly off shifts the risk only slightly."""
    both = np.concatenate([positive, unlabelled])
    random = np.random.default_rng(0)
    inputs = both.shape[1]
    net = Network(both.mean(0), both.std(0) + 0.02, [random.normal(0, inputs**-0.5, (inputs, HIDDEN)), np.zeros(HIDDEN),
                                                    random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    first, second = [np.zeros_like(p) for p in net.parameters], [np.zeros_like(p) for p in net.parameters]
    good = np.arange(len(both)) < len(positive)
    standard = (both - net.mean) / net.scale
    for step in range(1, STEPS + 1):
        hidden = net.hidden(both)
        score = _sigmoid(hidden @ net.parameters[2] + net.parameters[3])
        bad_risk = score[~good].mean() - prior * score[good].mean()
        steepness = score * (1 - score)
        slope = np.where(good, -prior / len(positive), 1 / len(unlabelled)) * steepness
        if bad_risk >= 0:
            slope -= np.where(good, prior / len(positive), 0) * steepness
        else:
            slope = -slope
        back = np.outer(slope, net.parameters[2]) * (1 - hidden**2)
        gradients = [standard.T @ back + 1e-4 * net.parameters[0], back.sum(0), hidden.T @ slope + 1e-4 * net.parameters[2], np.array([slope.sum()])]
        for p, g, m, v in zip(net.parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from these and trusted texts.

    Where only good texts score high, the unlabelled texts above a threshold
    relate to the trusted ones above it as this share.  Each half of the texts is
    scored by a model fitted on the other; the threshold is the one where that ratio
    and its standard error are least, of those that at least half of the trusted texts reach.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    # At an even prior, the risk is that of telling trusted from unlabelled texts.
    judges = [fit(positive[half::2], unlabelled[half::2], 0.5) for half in (1, 0)]
    trusted, others = (np.sort(np.concatenate([judge.score(texts[half::2]) for half, judge in enumerate(judges)]))
                       for texts in (positive, unlabelled))
    above = 1 - np.arange(len(trusted)) / len(trusted)
    others_above = 1 - np.searchsorted(others, trusted) / len(others)
    known = (others_above > 0) & (above >= 0.5)
    above, others_above = above[known], others_above[known]
    ratio = others_above / above
    error = ratio * np.sqrt((1 / above - 1) / len(trusted) + (1 / others_above - 1) / len(others))
    return float(np.clip(ratio[np.argmin(ratio + error)], 0.01, 0.99)) if len(ratio) else 0.01


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", most_rows: int = TRAINING_ROWS) -> Network:
    """Fit on documents that are not held out: those marked good are the trusted
    texts, and all others, whatever their label, are the unlabelled ones.  Texts
    marked bad are never used as such.

    At most `most_rows` trusted and as many unlabelled documents are used, chosen
    by a hash of the id.  Without trusted or unlabelled texts, every text scores
    just above one half.
    """
    @F.pandas_udf("array<double>")
    def shape_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shape(text) for text in texts])

    rows = training_rows(docs, labels.where(F.col(target) == 1), target, most_rows)
    trusted = rows.select(shape_of("text").alias("shape")).toPandas()
    chosen = docs.where(~held_out("doc_id")).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(most_rows)
    others = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select(shape_of("text").alias("shape")).toPandas()
    if not len(trusted) or not len(others):
        width = len(SHAPE)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.full(1, 1e-6)])
    positive, unlabelled = np.stack(trusted["shape"]), np.stack(others["shape"])
    return fit(positive, unlabelled, class_prior(positive, unlabelled))


def scorer(network: Network):
    """A column function from texts to scores between 0 and 1."""
    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.score(np.array([shape(text) for text in texts]).reshape(-1, len(SHAPE))))

    return quality


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; those held out taught the model nothing."""
    docs = read_corpus(spark, base)
    score = scorer(train(docs, read_corpus(spark, base, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
