"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over hashed letter
n-grams, predicts that bit, and the language whose codeword loses least, bits
weighted by how reliable they were in training, is chosen. A few wrong bits
therefore don't change the answer; two codewords that lose almost the same mark
the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus
from metrolens.llm.words import buffers

#: Training uses at most this many documents in all, shared evenly among the languages, those with the smallest hash of their id.
TRAINING_ROWS = 6000
BITS = 15
BUCKETS = 4096
#: A lead of less than this over the second language marks a text as ambiguous.
CLEAR_LEAD = 0.2
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
# Digits, punctuation and controls count as word borders.
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """Damped, length-normalised counts of hashed two- and three-byte sequences, one row per text."""
    joined = b"  ".join([*texts, b""])
    codes = _FOLDED[np.frombuffer(joined, np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[2:]
    two = codes[:-1] * np.uint32(257) + codes[1:]
    three = two[:-1] * np.uint32(263) + codes[2:]
    counts = np.zeros(len(texts) * BUCKETS)
    for grams in (two[: len(owner)], three):
        bucket = (grams * np.uint32(2654435761)) >> np.uint32(32 - 12)
        counts += np.bincount(owner * BUCKETS + bucket, minlength=len(counts))
    rows = np.sqrt(counts.reshape(len(texts), BUCKETS)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def codewords(languages: int, bits: int = BITS) -> np.ndarray:
    """One row of -1 and 1 per language; of many random codes the one whose closest words differ most."""
    random = np.random.default_rng(15)
    best, distance = None, -1
    for _ in range(200):
        code = random.permuted(np.where(np.arange(languages)[:, None] % 2 == 0, 1, -1).repeat(bits, axis=1), axis=0)
        agree = code @ code.T - (bits + 1) * np.eye(languages, dtype=int)
        if (found := int(bits - agree.max()) // 2) > distance:
            best, distance = code, found
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Weights per bucket and bit (the last row is the constant), the codewords and the bits' reliability."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    reliability: np.ndarray

    def losses(self, rows: np.ndarray) -> np.ndarray:
        """Loss of every language's codeword for every row."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        return np.stack([(np.logaddexp(0, -margins * word) * self.reliability).sum(1) for word in self.code], axis=1)


def train(rows: np.ndarray, labels: np.ndarray, steps: int = 150) -> LanguageModel | None:
    """Fit the bits' logistic classifiers together; none without labelled rows."""
    if not len(labels):
        return None
    languages, at = np.unique(labels.astype(str), return_inverse=True)
    code = codewords(len(languages))
    wanted = (code[at] + 1) / 2
    each = (len(at) / (len(languages) * np.bincount(at)))[at][:, None] / len(at)
    weights = np.zeros((BUCKETS + 1, BITS), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = ((1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1])))) - wanted) * each
        slope = np.vstack([rows.T @ error.astype(np.float32), error.sum(0, keepdims=True)])
        speed = 0.9 * speed - 20 * (slope + 1e-5 * weights)
        weights = (weights + speed).astype(np.float32)
    right = ((rows @ weights[:-1] + weights[-1] > 0) == (wanted > 0.5)).mean(0)
    reliability = np.clip(2 * right - 1, 0.01, 1)
    return LanguageModel(languages.tolist(), weights, code, reliability / reliability.sum() * BITS)


def smallest_hashes(docs: DataFrame, rows: int) -> DataFrame:
    """doc_id and lang of the `rows` documents of each language with the smallest hash of their id.

    Each language is first narrowed down in parts, so that no task sorts all of a common one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).withColumn("part", F.pmod("hash", F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("hash", "doc_id"))).where(F.col("n") <= rows)
    return chosen.select("doc_id", "lang")


def train_on(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from `text` and `lang`; rows without either are left out."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    counts = known.groupBy("lang").count().count()
    chosen = smallest_hashes(known, max(1, rows // max(counts, 1)))
    sample = known.select("doc_id", "text").join(F.broadcast(chosen.select(F.col("doc_id").alias("_chosen"), "lang")), F.col("doc_id") == F.col("_chosen"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers(x.as_py() for x in batch.column("text").cast(pa.binary())):
                grams = [row.astype(np.float16).tobytes() for row in gram_counts(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), batch.column("lang").slice(first, len(texts)), pa.array(grams, pa.binary())], ["doc_id", "lang", "grams"])

    found = sample.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(count, "doc_id long, lang string, grams binary").toPandas().sort_values(["doc_id", "lang"])
    return train(np.frombuffer(b"".join(found["grams"]), np.float16).reshape(-1, BUCKETS).astype(np.float32), found["lang"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every whole text.

    A text that is null or has no letter is `und` with score 0, as is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, texts in buffers(x.as_py() for x in batch.column("text").cast(pa.binary())):
                lettered = np.array([bool(_LETTER.search(text.decode())) for text in texts]) & (model is not None)
                best, score, lead = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
                if model is not None:
                    losses = model.losses(gram_counts(texts))
                    chances = np.exp(losses.min(1, keepdims=True) - losses)
                    chances /= chances.sum(1, keepdims=True)
                    best, ranked = chances.argmax(1), np.sort(chances, axis=1)
                    score = ranked[:, -1]
                    lead = score - (ranked[:, -2] if len(model.languages) > 1 else 0)
                names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(lettered & (lead < CLEAR_LEAD))],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def fold(parts: int) -> Column:
    """Which of so many parts a document belongs to, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; learned from two thirds of the documents, the last third is held out."""
    docs = read_corpus(spark, data_dir)
    found = identify(docs, train_on(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
