"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the negative class is never given.
Its risk is the unlabelled risk minus what the toxic share of unlabelled text
accounts for, and that difference is kept from falling below zero, which is
what stops a flexible model from explaining the training rows by heart.

A text is described by which words and word beginnings it has (ASCII letters in
lower case); beginnings catch the inflected forms of an insult. Only those that
toxic examples use significantly more often than text at large are kept, each
weighing in by the logarithm of that ratio; several linear classifiers are
trained on independent draws and averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.frames import Batches, add_columns, map_batches, table
from kirana.llm.words import LETTERS_AND_DIGITS, Words, word_blocks

#: Most toxic and unlabelled rows that training reads; more are sampled by hash.
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 12_000
FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6, 8)  # bytes
CLASSIFIERS = 3


@dataclass
class Model:
    weights: np.ndarray  # one row per classifier
    bias: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """Mean probability of the classifiers for each row of a block."""
        row, feature = presence(words, self.weights.any(axis=0))
        rows = len(words.first) - 1
        margins = [np.bincount(row, w[feature], rows) + b for w, b in zip(self.weights, self.bias, strict=True)]
        return np.mean([sigmoid(m) for m in margins], axis=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def presence(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a block: the hashed words and word
    beginnings of each row, only the ``wanted`` ones if given."""
    row = np.repeat(np.arange(len(words.first) - 1), words.counts)
    pairs = []
    for size in (0, *BEGINNINGS):
        longer = words.end - words.start > size
        value = words.hash if size == 0 else words.spans(words.start[longer], words.start[longer] + size) + np.uint64(size)
        feature = (value % np.uint64(FEATURES)).astype(np.int64)
        rows = row[longer]
        if wanted is not None:
            rows, feature = rows[wanted[feature]], feature[wanted[feature]]
        pairs.append(rows * FEATURES + feature)
    pairs = np.unique(np.concatenate(pairs))
    return pairs // FEATURES, pairs % FEATURES


def telling_words(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of each word's share in toxic rows to its share in the others,
    0 unless a likelihood-ratio test finds it larger (one false find expected)."""
    counts = [np.bincount(np.concatenate([f for f, t in zip(features, toxic, strict=True) if t == kind] or [[0][:0]]).astype(np.int64),
                          minlength=FEATURES) for kind in (True, False)]
    rows = toxic.sum()
    expected = (counts[1] + 0.5) * rows / max(1, len(toxic) - rows)
    ratio = np.log(np.maximum(counts[0], 1e-9) / expected)
    gain = 2 * (counts[0] * ratio - (counts[0] - expected))
    tested = max(2, np.count_nonzero(counts[0] + counts[1]))
    return np.where((ratio > 0) & (gain > 2 * np.log(tested)), ratio, 0)


def training_features(examples: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Features of each example text and whether it is confirmed toxic."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            packed = []
            for low, high, words in word_blocks(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                row, feature = presence(words)
                edges = np.searchsorted(row, np.arange(high - low + 1))
                packed += [feature[a:b].astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["features", "toxic"])

    rows = map_batches(examples, run, "features binary, toxic boolean").collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["features"])))  # the same model for any partitioning
    return [np.frombuffer(r["features"], np.int32) for r in rows], np.array([r["toxic"] for r in rows], bool)


def fit(features: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, prior: float, seed: int,
        epochs: int = 20, batch: int = 512, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss by Adam."""
    draw = np.random.default_rng(seed)
    number = np.cumsum(ratio > 0) - 1
    features = [number[f[ratio[f] > 0]] for f in features]
    scale = ratio[ratio > 0]
    weights = np.append(np.zeros(len(scale)), np.log(prior / (1 - prior)))
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    positive, unlabelled = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    epochs = max(epochs, 400 * batch // len(unlabelled))  # few rows make few steps per epoch
    for _ in range(epochs):
        draw.shuffle(unlabelled)
        for low in range(0, len(unlabelled), batch):
            u = unlabelled[low:low + batch]
            p = draw.choice(positive, min(batch, len(positive)), replace=False)
            chosen = [*p, *u]
            row = np.repeat(np.arange(len(chosen)), [len(features[i]) for i in chosen])
            column = np.concatenate([features[i] for i in chosen])
            margin = np.bincount(row, weights[column] * scale[column], len(chosen)) + weights[-1]
            probability = sigmoid(margin)
            as_negative = np.logaddexp(0, margin)
            negative_risk = as_negative[len(p):].mean() - prior * as_negative[:len(p)].mean()
            # Slopes of the risk by margin. The corrected negative risk pushes unlabelled
            # rows down; where it has fallen below zero, only that step is undone.
            slope = np.concatenate([np.full(len(p), -prior / len(p)), np.full(len(u), 1 / len(u))]) * probability
            if negative_risk < 0:
                slope = -slope
            else:
                slope[:len(p)] += prior / len(p) * (probability[:len(p)] - 1)
            gradient = np.append(np.bincount(column, slope[row] * scale[column], len(scale)) + decay * weights[:-1], slope.sum())
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    spread = np.zeros(FEATURES)
    spread[ratio > 0] = weights[:-1] * scale
    return spread, float(weights[-1])


def sampled(frame: DataFrame, total: int, wanted: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of
    id and text, so that copies of a text are drawn one by one."""
    if total <= wanted:
        return frame
    return frame.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(7)), F.lit(1 << 30)) < int((1 << 30) * wanted / total))


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows labelled toxic are the confirmed examples, all others count as
    unlabelled whatever their label; the labels as a whole only supply the share
    of toxic text. Null texts are skipped. None if no row is labelled toxic.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    joined = docs.where("text is not null").select("doc_id", "text").join(marked, "doc_id", "left")
    counts = {r["toxic"]: r["count"] for r in joined.groupBy("toxic").count().collect()}
    if not counts.get(True):
        return None
    prior = min(0.5, counts[True] / (counts[True] + counts.get(False, 0)))
    confirmed = sampled(joined.where("toxic"), counts[True], TOXIC_ROWS).select("text", F.lit(True).alias("toxic"))
    rest = sampled(docs.where("text is not null"), sum(counts.values()), UNLABELLED_ROWS)
    features, toxic = training_features(confirmed.unionByName(rest.select("text", F.lit(False).alias("toxic"))))
    ratio = telling_words(features, toxic)
    fitted = [fit(features, toxic, ratio, prior, seed) for seed in range(CLASSIFIERS)]
    return Model(np.array([w for w, _ in fitted], np.float32), np.array([b for _, b in fitted]))


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5), from the text alone.

    Null or empty text has the score of a text without words. Without a model
    every score is 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        text = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
        score = np.zeros(len(text))
        if shared.value is not None:
            for low, high, words in word_blocks(text, LETTERS_AND_DIGITS, lower=True):
                score[low:high] = shared.value.score(words)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return add_columns(docs, "score double, predicted int", compute)


def held_out() -> F.Column:
    """One document in five, by id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model from the rows that are not held out."""
    return train(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five is held out of training to
    measure the classifiers by."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_on(docs, table(spark, folder, "labels"))
    scored = score_toxicity(docs.withColumn("held_out", held_out()), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
