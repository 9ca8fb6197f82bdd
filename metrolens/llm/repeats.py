"""Exact removal of repeated strings by a suffix sort that compares hashes.

A byte goes if some string of LEAST_BYTES that covers it also starts earlier in the
corpus: in a smaller document, or earlier in the same one. Equal strings hold equal
seeds, short strings picked by their hash alone, at equal places. So only stretches
around seeds that recur are compared, those of one seed together: their positions
are sorted by the text that follows, and of equal neighbours all but the earliest
are repeats. Documents are judged as they came in, not as they are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus
from metrolens.llm.recurring import bucket_count, in_buckets, recurring_hashes, shards_of, totals_in
from metrolens.llm.suffixes import HashedText, sort_suffixes
from metrolens.llm.words import buffers, mix

LEAST_BYTES = 100
#: Length of a seed. Longer ones recur less often by chance but lie closer together.
SEED_BYTES = 32
_CODES = np.random.default_rng(32).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STRETCHES = {"seed": np.uint64, "doc": np.int64, "start": np.int64, "ahead": np.uint8, "windows": np.uint8}


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each `span` values in a row."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


def find_stretches(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Cut the positions where a string of LEAST_BYTES can start into stretches whose strings have one seed in common.

    Gives for each stretch: the number of its text, its first position, how far ahead the seed lies, how many
    positions it has, and the seed's hash. The seed of a string is its leftmost short string of least hash.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = b"".join(texts)
    if lengths.max(initial=0) < LEAST_BYTES:
        return {"text": np.empty(0, np.int64), "start": np.empty(0, np.int64), "ahead": np.empty(0, np.int64), "windows": np.empty(0, np.int64), "seed": np.empty(0, np.uint64)}
    seeds, width = _CODES[np.frombuffer(joined, np.uint8)], 1
    while width < SEED_BYTES:
        seeds = seeds[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + seeds[width:]
        width *= 2
    seeds = mix(seeds)
    ranked = (seeds & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(seeds), dtype=np.uint64)
    chosen = (_sliding_least(ranked, LEAST_BYTES - SEED_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(chosen)]
    inside = np.arange(len(chosen)) + LEAST_BYTES <= ends[owner]
    positions = np.flatnonzero(inside)
    chosen, owner = chosen[positions], owner[positions]
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    begin = positions[first]
    return {"text": owner[first], "start": begin - (ends - lengths)[owner[first]], "ahead": chosen[first] - begin, "windows": np.diff(first, append=len(chosen)), "seed": seeds[chosen[first]]}


def repeated_starts(stretches: dict[str, np.ndarray], text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and offset of each position whose string also starts earlier; `text` holds the stretches end to end."""
    windows = stretches["windows"].astype(np.int64)
    size = windows + LEAST_BYTES - 1
    begin = np.cumsum(size) - size
    hashed = HashedText(text, LEAST_BYTES)
    order = np.lexsort((stretches["start"], stretches["doc"]))

    # Of stretches that are equal as a whole the earliest stays; two strings at their ends cover all their bytes.
    _, first, place = np.unique(mix(hashed.hashes(begin, size) + windows.astype(np.uint64))[order], return_index=True, return_inverse=True)
    original = np.empty(len(order), np.int64)
    original[order] = order[first[place]]
    copied = (original != np.arange(len(order))) & (windows == windows[original])
    copied &= hashed.equal(begin, begin[original]) & hashed.equal(begin + windows - 1, begin[original] + windows - 1)
    copies, order = np.flatnonzero(copied), order[~copied[order]]

    stretch, offset = _expand(order, windows)
    # Equal strings have their seed at the same place, so only those are sorted together; a string whose hash is unique there has no equal.
    lists = mix(stretches["seed"][stretch] + (stretches["ahead"][stretch] - offset).astype(np.uint64))
    whole = lists ^ hashed.hashes(begin[stretch] + offset, LEAST_BYTES)
    together = np.argsort(whole, kind="stable")
    same = whole[together[1:]] == whole[together[:-1]]
    several = np.sort(together[np.append(same, False) | np.append(False, same)]) if len(whole) else together
    several = several[np.argsort(lists[several], kind="stable")]
    stretch, offset, lists = stretch[several], offset[several], lists[several]
    at = begin[stretch] + offset
    by_text = sort_suffixes(hashed, at, np.cumsum(np.diff(lists, prepend=lists[:1]) != 0))
    earlier, later = by_text[:-1], by_text[1:]
    repeated = later[(lists[earlier] == lists[later]) & hashed.equal(at[earlier], at[later])]
    copy_stretch, copy_offset = _expand(copies, windows)
    return np.append(copy_stretch, stretch[repeated]), np.append(copy_offset, offset[repeated])


def _expand(stretches: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the given stretches, as stretch and offset."""
    n = windows[stretches]
    return np.repeat(stretches, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join byte ranges that overlap or touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _texts(table: pa.Table) -> list[bytes]:
    return [x.as_py() or b"" for x in table.column("text").cast(pa.binary())]


def _offsets(ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Where each row's text begins in its document: 0, unless rows share a doc_id; then they follow each other, ordered by text."""
    offsets = np.zeros(len(ids), np.int64)
    _, place, copies = np.unique(ids, return_inverse=True, return_counts=True)
    shared: dict[int, list[int]] = {}
    for row in np.flatnonzero(copies[place] > 1).tolist():
        shared.setdefault(ids[row], []).append(row)
    for rows in shared.values():
        rows.sort(key=texts.__getitem__)
        offsets[rows] = np.cumsum([0, *(len(texts[row]) for row in rows[:-1])])
    return offsets


def repeated_spans(bucketed: DataFrame, buckets: int) -> DataFrame:
    """Rows of bucket and packed `docs`, `starts` and `ends`: byte ranges to remove."""

    def seeds_of(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(find_stretches(texts)["seed"] for _, texts in buffers(_texts(table)))])

    def send(key: tuple[pa.Scalar], table: pa.Table, recurring: pa.Table) -> pa.Table:
        texts, docs = _texts(table), table.column("doc_id").to_numpy()
        found = [part | {"text": part["text"] + first} for first, some in buffers(texts) for part in [find_stretches(some)]]
        found = {name: np.concatenate([np.empty(0, np.int64).astype(found[0][name].dtype if found else np.int64), *(part[name] for part in found)]) for name in ("text", "start", "ahead", "windows", "seed")}
        kept = totals_in(recurring, found["seed"].astype(np.uint64), buckets) > 1
        found = {name: values[kept] for name, values in found.items()}
        found["doc"] = docs[found["text"]] if len(docs) else np.empty(0, np.int64)
        shard = shards_of(found["seed"].astype(np.uint64), buckets)
        order = np.argsort(shard, kind="stable")
        parts = [p for p in np.split(order, np.searchsorted(shard[order], np.arange(1, buckets))) if len(p)]
        ends = found["start"] + found["windows"] + LEAST_BYTES - 1
        pieces = pa.array([b"".join(texts[t][a:b] for t, a, b in zip(found["text"][p].tolist(), found["start"][p].tolist(), ends[p].tolist(), strict=True)) for p in parts], pa.binary())
        found["start"] = found["start"] + _offsets(docs, texts)[found["text"]]
        columns = {name: pa.array([found[name][p].astype(kind).tobytes() for p in parts], pa.binary()) for name, kind in _STRETCHES.items()}
        return pa.table({"bucket": pa.array([key[0].as_py()] * len(parts), pa.int32()), "shard": pa.array([int(shard[p[0]]) for p in parts], pa.int32()), **columns, "pieces": pieces})

    def compare(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        stretches = {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in _STRETCHES.items()}
        bucket = np.repeat(table.column("bucket").to_numpy(), [len(x) // 8 for x in table.column("seed").to_pylist()])
        stretch, offset = repeated_starts(stretches, b"".join(table.column("pieces").to_pylist()))
        order = np.lexsort((offset, stretch))
        stretch, offset = stretch[order], offset[order]
        # Neighbouring positions of a stretch become one range.
        first = np.flatnonzero((np.diff(stretch, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
        last = np.append(first[1:], len(stretch))[: len(first)] - 1
        starts = stretches["start"][stretch[first]] + offset[first]
        ends = stretches["start"][stretch[last]] + offset[last] + LEAST_BYTES
        docs, bucket = stretches["doc"][stretch[first]], bucket[stretch[first]]
        numbers = np.unique(bucket)
        parts = [np.flatnonzero(bucket == n) for n in numbers]
        packed = {name: pa.array([values[p].astype(np.int64).tobytes() for p in parts], pa.binary()) for name, values in (("docs", docs), ("starts", starts), ("ends", ends))}
        return pa.table({"bucket": pa.array(numbers, pa.int32()), **packed})

    recurring = recurring_hashes(bucketed, seeds_of, buckets)
    schema = ", ".join(["bucket int, shard int", *(f"{name} binary" for name in _STRETCHES), "pieces binary"])
    sent = bucketed.groupBy("bucket").cogroup(recurring.groupBy("bucket")).applyInArrow(send, schema)
    return sent.groupBy("shard").applyInArrow(compare, "bucket int, docs binary, starts binary, ends binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, `kept` (its bytes without repeated strings), n_bytes and `spans`, the removed byte ranges.

    Null and empty texts have no bytes. A cut may fall inside a character, so `kept`
    is binary. Rows without a doc_id are left out. Rows that share one are parts of
    one document, ordered by their text: what the first holds stays, and the others
    lose what is repeated.
    """
    buckets = bucket_count(docs)
    bucketed = in_buckets(docs.where("doc_id is not null"), buckets)

    def cut(key: tuple[pa.Scalar], table: pa.Table, spans: pa.Table) -> pa.Table:
        docs, starts, ends = (np.frombuffer(b"".join(spans.column(c).to_pylist()), np.int64) for c in ("docs", "starts", "ends"))
        order = np.argsort(docs, kind="stable")
        docs, starts, ends = docs[order], starts[order], ends[order]
        ids, texts, kept, removed = table.column("doc_id").to_numpy(), _texts(table), [], []
        for text, first, a, b in zip(texts, _offsets(ids, texts).tolist(), np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right"), strict=True):
            own = (starts[a:b] >= first) & (starts[a:b] < first + len(text))
            begin, end = (x.tolist() for x in merge_spans(starts[a:b][own] - first, ends[a:b][own] - first))
            kept.append(b"".join(text[i:j] for i, j in zip([0, *end], [*begin, len(text)], strict=True)))
            removed.append([{"start": i, "end": j} for i, j in zip(begin, end, strict=True)])
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_bytes": pa.array([len(k) + sum(s["end"] - s["start"] for s in r) for k, r in zip(kept, removed, strict=True)], pa.int64()),
                "spans": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    spans = repeated_spans(bucketed, buckets)
    return bucketed.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings from all documents: bytes before, bytes and runs removed, and a digest of what stays."""
    cut = remove_repeats(read_corpus(spark, data_dir))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
