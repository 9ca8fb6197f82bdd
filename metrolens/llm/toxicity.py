"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight per term the model learns a short vector per term; the product of
two vectors is the weight of the pair. A text can therefore be toxic for an insult
that meets a mention of a group, though neither is toxic alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus
from metrolens.llm.language import fold
from metrolens.llm.words import buffers, word_hashes

#: Training uses at most this many labelled documents, those with the smallest hash of their id.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 17
FACTORS = 4
PASSES = 25
LEAST_TEXTS = 5
WEIGHT_STEP, SHRINKAGE = 10.0, 7e-4
VECTOR_STEP, VECTOR_SHRINKAGE = 0.1, 1e-2
DECAY = 0.2
TOXIC_FROM = 0.3

# Punctuation separates terms as blanks do, so that "idiot!" and "idiot" are one term.
_TO_BLANK = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of all texts, text by text, and for each text their number."""
    words, counts = word_hashes([t.translate(_TO_BLANK) for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    keys = np.unique(owner * BUCKETS + (words >> np.uint64(64 - 17)).astype(np.int64))
    return (keys % BUCKETS).astype(np.int32), np.bincount(keys // BUCKETS, minlength=len(texts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; 0 for a text without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@dataclass
class FactorizationMachine:
    """score = sigmoid(constant + sum of term weights + sum over pairs of the product of their vectors)."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # A long text has many harmless terms; a fixed scale keeps pairs comparable with single terms.
        vectors = self.vectors[terms]
        together = _sums(vectors, counts)
        pairs = ((together**2) - _sums(vectors**2, counts)).sum(1) / 2
        return self.constant + _sums(self.weights[terms], counts) + pairs

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(terms, counts), -30, 30)))


def train(terms: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> FactorizationMachine:
    """Fit by gradient steps over small groups of texts, in a fixed order.

    Each step shrinks the weights by a fixed amount, which leaves 0 for the many terms
    that tell nothing. Terms of fewer than LEAST_TEXTS texts get no weight at all.
    """
    random = np.random.default_rng(5)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    frequent = np.bincount(terms, minlength=BUCKETS) >= LEAST_TEXTS
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS), random.normal(0, 0.01, (BUCKETS, FACTORS)) * frequent[:, None])
    if not frequent.any() or toxic.min() == toxic.max():
        return model
    ids, owner = np.flatnonzero(frequent), np.repeat(np.arange(len(counts)), counts)[frequent[terms]]
    terms, counts = terms[frequent[terms]], np.bincount(owner, minlength=len(counts))
    starts = np.cumsum(counts) - counts
    for number in range(PASSES):
        pace = 1 / (1 + DECAY * number)
        for texts in np.array_split(random.permutation(len(toxic)), max(1, len(toxic) // 256)):
            n = counts[texts]
            mine = terms[np.repeat(starts[texts] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            own = np.repeat(np.arange(len(texts)), n)
            error = (model.scores(mine, n) - toxic[texts]) / len(texts)
            model.constant -= pace * error.sum()
            weights = model.weights[ids] - pace * WEIGHT_STEP * np.bincount(mine, error[own], BUCKETS)[ids]
            model.weights[ids] = np.sign(weights) * np.maximum(np.abs(weights) - pace * WEIGHT_STEP * SHRINKAGE, 0)
            vectors = model.vectors[mine]
            pull = error[own][:, None] * (_sums(vectors, n)[own] - vectors)
            step = np.stack([np.bincount(mine, column, BUCKETS)[ids] for column in pull.T], axis=1)
            # Many terms of a long text pull together; a bounded step keeps their pairs from running away.
            step *= np.minimum(1, 0.2 / np.maximum(np.abs(VECTOR_STEP * step), 1e-12))
            model.vectors[ids] -= VECTOR_STEP * (step + VECTOR_SHRINKAGE * model.vectors[ids])
    return model


def train_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from the texts of documents whose `toxic` (0 or 1) is known; a null text counts as empty."""
    chosen = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int")).orderBy(F.xxhash64("_labelled"), "_labelled", "toxic").limit(rows)
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).drop("_labelled")

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers(x.as_py() for x in batch.column("text").cast(pa.binary())):
                terms, counts = term_buckets(texts)
                parts = [part.tobytes() for part in np.split(terms, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), batch.column("toxic").slice(first, len(texts)), pa.array(parts, pa.binary())], ["doc_id", "toxic", "terms"])

    found = sample.mapInArrow(hash_terms, "doc_id long, toxic int, terms binary").toPandas().sort_values(["doc_id", "toxic"])
    return train(np.frombuffer(b"".join(found["terms"]), np.int32), found["terms"].map(len).to_numpy(int) // 4, found["toxic"].to_numpy(float))


def score_texts(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every whole text; null and empty texts get the score of no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers(x.as_py() for x in batch.column("text").cast(pa.binary())):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(shared.value.scores(*term_buckets(texts)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the model learns from three quarters of the labelled ones, the last quarter is held out."""
    docs = read_corpus(spark, data_dir)
    model = train_on(docs, read_corpus(spark, data_dir, "labels").where(fold(4) != 2))
    scored = score_texts(docs, model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
