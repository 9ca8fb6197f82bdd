"""Quality rules learned from labelled documents.

Every document gets a row of text statistics. Sequential covering then learns an
ordered list of rules from the labelled ones: a rule is a conjunction of
thresholds, grown condition by condition on two thirds of the rows and pruned on
the rest, and the rows it covers are set aside before the next is learned. The
list is a plain Spark expression, so people can read and edit what it rejects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.llm.corpus import read_corpus
from metrolens.workspace import checkpointed

#: Rules are learned from at most this many labelled documents, those with the smallest hash of their id.
LABELLED_ROWS = 60_000
#: A rule must hold for this share of the low-quality documents among those it covers in the pruning rows.
LEAST_PRECISION = 0.9
#: And it must cover this many low-quality documents there.
LEAST_COVERED = 5
MOST_RULES = 12
MOST_CONDITIONS = 4
LEAST_WORDS = 50

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_digits", "n_capitals", "n_marks")
#: What the rules may ask about, each a share or a mean, so that a threshold means the same for short and long texts.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def count_text(text: str | None) -> tuple[int, ...]:
    """The statistics of one whole text, in the order of the columns; a null text has none of anything."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        covered = bytearray(n)
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                covered[first : first + 3] = covered[i : i + 3] = b"\1\1\1"
        repeated = covered.count(1)
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    return (
        n,
        len(raw.translate(None, _BLANKS + _CONTINUATION)),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(set(words)),
        without(b"0123456789"),
        without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        without(b"!?:;/\\@_=+~^()[]{}-\"'"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row of statistics per document, counted over the whole text."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *(T.StructField(name, T.LongType()) for name in _COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count_text(x.as_py()) for x in batch.column("text")], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(column) for column in rows.T)], ["doc_id", *_COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def feature(name: str) -> Column:
    """A feature as a Spark expression over the statistics; 0 where its base is 0."""
    part, base = FEATURES[name]
    value = F.col(part).cast("double")
    return value if base is None else F.when(F.col(base) > 0, value / F.col(base)).otherwise(0.0)


@dataclass(frozen=True)
class Rule:
    """Documents that meet every condition are of low quality; a condition is (feature, is it at most, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, (feature(name) <= limit if below else feature(name) > limit for name, below, limit in self.conditions))

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(lambda a, b: a & b, (values[name] <= limit if below else values[name] > limit for name, below, limit in self.conditions))

    def __str__(self) -> str:
        return " and ".join(f"{name} {'<=' if below else '>'} {limit:.4g}" for name, below, limit in self.conditions)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule | None:
    """Add the condition with the highest information gain until no good document is covered."""
    inside, conditions = np.ones(len(bad), bool), []
    while len(conditions) < MOST_CONDITIONS and (~bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        best, gain = None, 1e-9
        for name in FEATURES:
            x, y = values[name][inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, found = x[order], np.cumsum(y[order])
            last = np.flatnonzero(np.diff(x) > 0)
            for below, covered, hits in ((True, last + 1, found[last]), (False, n - last - 1, p - found[last])):
                gains = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / np.maximum(covered, 1)) - np.log2(p / n)), 0)
                if len(gains) and gains.max() > gain:
                    at = last[int(gains.argmax())]
                    best, gain = (name, below, float((x[at] + x[at + 1]) / 2)), gains.max()
        if best is None:
            break
        conditions.append(best)
        inside &= Rule((best,)).covers(values)
    return Rule(tuple(conditions)) if conditions else None


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop the last conditions that don't help on rows that the rule was not grown on."""

    def worth(shorter: Rule) -> float:
        covered = shorter.covers(values)
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)), key=worth)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """The decision list for rows of features and whether each is of low quality; empty if nothing can be told."""
    rules, fold = [], np.arange(len(bad)) % 3
    left = np.ones(len(bad), bool)
    while len(rules) < MOST_RULES:
        grow, prune = left & (fold != 0), left & (fold == 0)
        if not bad[grow].any() or not bad[prune].any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        if rule is None:
            break
        held = {k: v[prune] for k, v in values.items()}
        rule = _prune(rule, held, bad[prune])
        covered = rule.covers(held)
        hits = (covered & bad[prune]).sum()
        if hits < LEAST_COVERED or hits < LEAST_PRECISION * covered.sum():
            break
        rules.append(rule)
        left &= ~rule.covers(values)
    return rules


def learn_from_labels(statistics: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from the `quality` (1 good, 0 low) of labelled documents; rows with a null label are left out."""
    known = labels.where("quality is not null").select(F.col("doc_id").alias("_labelled"), "quality")
    sample = (
        statistics.join(known, F.col("doc_id") == F.col("_labelled"))
        .select("quality", "doc_id", *(feature(name).alias(name) for name in FEATURES))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
        .toPandas()
    )
    return learn_rules({name: sample[name].to_numpy(float) for name in FEATURES}, sample["quality"].to_numpy() == 0)


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a document, from 1; null if none does."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(rule.column(), i).otherwise(number)
    return number


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: `base_failed`, the `rule` that rejects it, and `kept`.

    The texts are read once; the statistics are written to the checkpoint folder
    for learning and judging. Without labels only the base conditions reject.
    """
    statistics = checkpointed(text_statistics(docs))
    judged = statistics.withColumns({"base_failed": base_failed(), "rule": rejected_by(learn_from_labels(statistics, labels))})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones."""
    judged = judge_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
