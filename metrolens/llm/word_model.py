"""Language model of word runs with interpolated modified Kneser-Ney smoothing.

Spark first counts the words and numbers them, the frequent ones first. It then counts
the longest runs of numbers: every task adds up its own, then one task per shard of
contexts merges them and passes on how many different words stand before each run that
is one word shorter, down to single words. Each shard is stored as hash tables in the
shared checkpoint folder, which the workers map into memory, so that scoring reads
only the pages it needs and no process ever holds the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus
from metrolens.llm.language import fold
from metrolens.llm.words import buffers, mix, word_hashes
from metrolens.workspace import shared_dir

#: Words are told apart by 48 bits of their hash; the lowest one marks the end of a text.
WORD_BITS = 48
END = np.uint64(0)
#: Numbers before those of the words: for the time before a text starts, and for words that were not counted.
START, UNKNOWN, FIRST = 0, 1, 2
#: Length of the longest runs: a word is judged by the ORDER - 1 words before it.
ORDER = 3
#: Words that a task counts together before it passes them on, and that it scores together.
COUNTED_BYTES, SCORED_BYTES = 12 << 20, 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the texts in order, and for each text their number: its words and one end."""
    words, counts = word_hashes(texts)
    words = np.maximum(words >> np.uint64(64 - WORD_BITS), END + np.uint64(1))
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _runs(numbers: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """Each token's number after those of its `order` - 1 predecessors in the text, one array per place."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
    return [*(np.where(place >= back, np.roll(numbers, back), START) for back in range(order - 1, 0, -1)), numbers]


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = mix(keys * _STEP + column.astype(np.uint64) + np.uint64(1))
    return keys


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys) % np.uint64(shards)).astype(np.int64)


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the one before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(differs)


def _merged(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows in the order of their columns, all below 2**32, with the sums of their counts."""
    pairs = [np.left_shift(a, 32) | b for a, b in zip(columns[::2], [*columns[1::2], 0][: len(columns[::2])], strict=True)]
    order = np.lexsort(pairs[::-1])
    first = _changes([p[order] for p in pairs])
    return [c[order[first]] for c in columns], np.add.reduceat(counts[order], first)


def _smallest(values: np.ndarray) -> np.ndarray:
    """Whole numbers of 0 or more in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _pack(numbers: np.ndarray) -> bytes:
    """The numbers in their smallest type, first their lowest bytes, then the next ones, compressed; before them, the type's size and the length."""
    small = _smallest(numbers)
    planes = small.view(np.uint8).reshape(-1, small.itemsize).T.tobytes()
    return bytes([small.itemsize]) + len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True) if planes else b""


def _unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.empty(0, np.int64)
    planes = pa.decompress(packed[9:], int.from_bytes(packed[1:9], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(packed[0], -1).T.copy().view(f"u{packed[0]}").ravel().astype(np.int64)


def _pack_sorted(columns: list[np.ndarray]) -> list[bytes]:
    """Packs of sorted rows; the first column as the steps between its values."""
    return [_pack(np.diff(columns[0], prepend=0)), *map(_pack, columns[1:])]


def _unpack_sorted(parts: list[list[bytes]]) -> list[np.ndarray]:
    """The columns of several packs of sorted rows, one after the other."""
    columns = [[np.cumsum(_unpack(p)) if i == 0 else _unpack(p) for p in column] for i, column in enumerate(zip(*parts, strict=True))]
    return [np.concatenate(column) for column in columns]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name of its own first, so that a repeated or lost task leaves no half file."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}.npy"
    np.save(part, values)
    os.replace(part, f"{folder}/{name}.npy")


def _save_table(folder: str, name: str, keys: np.ndarray, values: list[np.ndarray]) -> None:
    """A hash table of different keys with a row of values for each.

    The highest bits of a key choose one of the table's bins, which hold 8 to 16 keys on average.
    Its next 32 bits are kept, so that a strange key is hardly ever taken for one of the table,
    however large that is. Few rows of values differ, so that each key has the place of its row.
    """
    order = np.argsort(keys)
    bits = max(1, len(keys).bit_length() - 4)
    bins = np.searchsorted(keys[order], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    _save(folder, f"{name}-keys", np.concatenate([[bits], bins, [len(keys)], keys[order] << np.uint64(bits) >> np.uint64(32)]).astype(np.uint32))
    _, first, place = np.unique(_keys(values), return_index=True, return_inverse=True)
    _save(folder, f"{name}-places", _smallest(place[order]))
    _save(folder, f"{name}-values", np.stack(values, axis=1)[first])


def _find(path: str, keys: np.ndarray) -> np.ndarray:
    """The row of values of each key in a stored table, zeros for unknown ones."""
    held, places, values = (_mapped(f"{path}-{part}.npy") for part in ("keys", "places", "values"))
    found = np.zeros((len(keys), values.shape[1]), np.int64)
    if len(places):
        bits = int(held[0])
        bins, kept = held[1 : (1 << bits) + 2], held[(1 << bits) + 2 :]
        own, sought = (keys >> np.uint64(64 - bits)).astype(np.int64), (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        at, end = bins[own].astype(np.int64), bins[own + 1].astype(np.int64)
        for power in range(int((end - at).max(initial=0)).bit_length() - 1, -1, -1):
            ahead = at + (1 << power)
            at += ((ahead <= end) & (kept.take(ahead - 1, mode="clip") < sought)) << power
        known = np.flatnonzero((at < end) & (kept.take(at, mode="clip") == sought))
        found[known] = values[places[at[known]]]
    return found


def _often(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(often: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from a count of 0, 1, 2 and 3 or more; half of each where too little was counted."""
    n1, n2, n3, n4 = (float(n) for n in often)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 1.0, 1.5])
    share = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


@lru_cache(maxsize=8192)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _by_shard(shard: np.ndarray, keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places of its keys, sorted by the keys' highest bits."""
    order = np.argsort(shard.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20))
    at = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(at)):
        yield int(number), order[at[number] : at[number + 1]]


def _word_rows(folder: str, shards: int, tokens: np.ndarray, *columns: str) -> tuple[np.ndarray, ...]:
    """The number of each token and its values in the columns, 0 for words that were not counted."""
    distinct, back = np.unique(tokens, return_inverse=True)
    found = np.zeros((1 + len(columns), len(distinct)), np.int64)
    found[0] = UNKNOWN
    for shard, own in _by_shard(_shard(distinct, shards), distinct << np.uint64(64 - WORD_BITS), shards):
        held = _mapped(f"{folder}/words-{shard}.npy")
        if len(held):
            place = np.minimum(np.searchsorted(held, distinct[own]), len(held) - 1)
            known = held[place] == distinct[own]
            rank = _mapped(f"{folder}/ranks-{shard}.npy")[place[known]].astype(np.int64)
            found[:, own[known]] = [FIRST + rank * shards + shard, *(_mapped(f"{folder}/{column}-{shard}.npy")[rank] for column in columns)]
    return tuple(found[:, back])


@dataclass(frozen=True)
class WordModel:
    """Where the tables lie, and the totals of the whole training text."""

    folder: str
    shards: int
    tokens: int
    words: int
    followed: int
    gram_discounts: dict[int, np.ndarray]
    word_discounts: np.ndarray
    left_over: float

    def _look_up(self, table: str, shard: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        found = np.zeros((len(keys), width), np.int64)
        for number, own in _by_shard(shard, keys, self.shards):
            found[own] = _find(f"{self.folder}/{table}-{number}", keys[own])
        return found

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, and log10 probability by add-half word counts and by the model."""
        tokens, counts = text_tokens(texts)
        numbers, count, variety = _word_rows(self.folder, self.shards, tokens, "counts", "variety")
        runs = _runs(numbers, counts, max(self.gram_discounts))
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        chance = (variety - self.word_discounts[np.minimum(variety, 3)]) / max(self.followed, 1) + self.left_over / (self.words + 1)
        for n, taken in sorted(self.gram_discounts.items()) if self.words else []:
            context = _keys(runs[-n:-1])
            shard = _shard(context, self.shards)
            follow = self._look_up(f"contexts{n}", shard, context, 4)
            seen = self._look_up(f"runs{n}", shard, _keys(runs[-n:]), 1)[:, 0]
            total = np.maximum(follow[:, 0], 1)
            kept = np.where(follow[:, 0] > 0, follow[:, 1:] @ taken[1:] / total, 1)
            chance = (seen - taken[np.minimum(seen, 3)]) / total + kept * chance
        starts = np.cumsum(counts) - counts
        return counts, np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(np.log10(chance), starts)


def _local_path(folder: str) -> str:
    """The folder as a path that can be mapped into memory."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that is mounted on every machine, not {folder}")
    return unquote(parsed.path)


def train(docs: DataFrame, order: int = ORDER) -> WordModel:
    """Count the runs of up to `order` words, two at least, of all texts and store the model; null texts count as empty ones."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    # Every shard sends a part to every other one, so there is one for each shuffle partition and no more.
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = _local_path(f"{shared_dir(docs.sparkSession)}/word-model-{uuid.uuid4().hex}")
    os.makedirs(folder)

    def token_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        texts = (x.as_py() for batch in batches for x in batch.column("text").cast(pa.binary()))
        for _, some in buffers(texts, COUNTED_BYTES):
            found = [text_tokens(part) for _, part in buffers(some)]
            yield tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in token_parts(batches):
            words, counts = np.unique(tokens, return_counts=True)
            shard = _shard(words, shards)
            parts = [np.flatnonzero(shard == number) for number in range(shards)]
            packed = [[_pack_sorted([words[p].astype(np.int64)])[0], _pack(counts[p])] for p in parts]
            yield pa.RecordBatch.from_pydict({"shard": pa.array(range(shards), pa.int32()), "words": pa.array(packed, pa.list_(pa.binary()))})

    def store_words(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        held, counts = _unpack_sorted(table.column("words").to_pylist())
        words, place = np.unique(held.astype(np.uint64), return_inverse=True)
        counts = np.bincount(place, counts, len(words)).astype(np.int64)
        frequent_first = np.argsort(-counts, kind="stable")
        _save(folder, f"words-{number}", words)
        _save(folder, f"ranks-{number}", _smallest(np.argsort(frequent_first)))
        _save(folder, f"counts-{number}", _smallest(counts[frequent_first]))
        return pa.table({"tokens": pa.array([int(counts.sum())], pa.int64()), "words": pa.array([len(words)], pa.int64())})

    def dealt(runs: list[np.ndarray], often: list[int]) -> dict[str, pa.Array]:
        """The different runs and how often each is given, by the shard of their context; single words by their own."""
        shard = _shard(_keys(runs[:-1]), shards) if len(runs) > 1 else (runs[0] - FIRST) % shards
        (shard, *runs), counts = _merged([shard, *runs], np.ones(len(shard), np.int64))
        at = np.searchsorted(shard, np.arange(shards + 1))
        parts = [slice(*ends) for ends in zip(at[:-1], at[1:], strict=True)]
        return {
            "shard": pa.array(range(shards), pa.int32()),
            "runs": pa.array([_pack_sorted([r[p] for r in runs]) for p in parts], pa.list_(pa.binary())),
            "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary()),
            # The counts of counts travel with the first part alone, so that they are added once.
            "often": pa.array([often, *[[0] * len(often)] * (shards - 1)], pa.list_(pa.int64())),
        }

    def received(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The different runs of a shard in order, the sums of their counts, and the counts of counts of longer runs."""
        counts = np.concatenate([_unpack(x) for x in table.column("counts").to_pylist()])
        return *_merged(_unpack_sorted(table.column("runs").to_pylist()), counts), np.array(table.column("often").to_pylist(), np.int64).sum(0)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in token_parts(batches):
            yield pa.RecordBatch.from_pydict(dealt(_runs(_word_rows(folder, shards, tokens)[0], counts, order), []))

    def store_runs(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        runs, counts, longer = received(table)
        name = f"{len(runs)}-{key[0].as_py()}"
        _save_table(folder, f"runs{name}", _keys(runs), [counts])
        first = _changes(runs[:-1])
        follow = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        _save_table(folder, f"contexts{name}", _keys([r[first] for r in runs[:-1]]), follow)
        return pa.table(dealt(runs[1:], [*longer.astype(int).tolist(), *_often(counts).tolist()]))

    def store_variety(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        """How many different words stand before each word."""
        number = key[0].as_py()
        (words,), counts, longer = received(table)
        variety = np.zeros(len(_mapped(f"{folder}/words-{number}.npy")), np.int64)
        variety[(words - FIRST) // shards] = counts
        _save(folder, f"variety-{number}", _smallest(variety))
        return pa.table({"sums": pa.array([[int(x) for x in (counts.sum(), (counts > 2).sum(), *_often(counts), *longer)]], pa.list_(pa.int64()))})

    texts = docs.select("text")
    stored = texts.mapInArrow(count_words, "shard int, words array<binary>").groupBy("shard").applyInArrow(store_words, "tokens long, words long").collect()
    tokens, words = (sum(row[name] for row in stored) for name in ("tokens", "words"))
    columns = "shard int, runs array<binary>, counts binary, often array<long>"
    counted = texts.mapInArrow(count_runs, columns)
    for _ in range(order - 1):
        counted = counted.groupBy("shard").applyInArrow(store_runs, columns)
    rows = counted.groupBy("shard").applyInArrow(store_variety, "sums array<long>").collect() if words else []
    sums = np.array([row["sums"] for row in rows], np.int64).reshape(-1, 6 + 4 * (order - 1)).sum(0)
    for number in range(0 if words else shards):
        _save(folder, f"words-{number}", np.empty(0, np.uint64))
    followed, frequent = (int(x) for x in sums[:2])
    taken = discounts(sums[2:6])
    left_over = float(taken[1] * sums[2] + taken[2] * sums[3] + taken[3] * frequent) / followed if followed else 1.0
    by_length = {n: discounts(often) for n, often in zip(range(order, 1, -1), sums[6:].reshape(-1, 4), strict=True)}
    return WordModel(folder, shards, tokens, words, followed, by_length, taken, left_over)


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every whole text; a null or empty one has its end alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers((x.as_py() for x in batch.column("text").cast(pa.binary())), SCORED_BYTES):
                columns = [pa.array(x) for x in model.score(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of them; the last fifth is held out."""
    docs = read_corpus(spark, data_dir)
    model = train(docs.where(fold(5) != 1))
    return score_texts(docs, model).select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
