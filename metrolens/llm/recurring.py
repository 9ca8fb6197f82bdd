"""Which hashes occur more than once in a table that is dealt over buckets.

Each bucket sends its distinct hashes, with counts, to be added up by shard, and
gets back those that occur again anywhere. No task ever holds more than the distinct
hashes of a bucket or of a shard, however often a hash occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Low bits choose the shard; the 40 bits above them travel.
_SHARD_BITS = np.uint64(24)


def bucket_count(frame: DataFrame) -> int:
    """Buckets and shards follow the session's shuffle partitions, two each, so that uneven dealing evens out."""
    return 2 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, text and the bucket that a document belongs to."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))


def shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes & np.uint64((1 << 24) - 1)) % np.uint64(shards)).astype(np.int32)


def _joined(high: bytes | np.ndarray, low: bytes | np.ndarray) -> np.ndarray:
    """Keys from their upper 8 and lower 32 bits, which travel apart because sorted keys have equal upper ones."""
    return (np.frombuffer(high, np.uint8).astype(np.uint64) << np.uint64(32)) | np.frombuffer(low, np.uint32)


def recurring_hashes(bucketed: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], shards: int) -> DataFrame:
    """Rows of bucket, shard, packed keys (`high` and `low` bits) and their `totals`, for hashes that occur twice or more in all buckets together."""

    def send(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hashes, copies = np.unique(hashes_of(table), return_counts=True)
        shard = shards_of(hashes, shards)
        order = np.argsort(shard, kind="stable")
        parts = np.split(order, np.searchsorted(shard[order], np.arange(1, shards)))
        keys = hashes >> _SHARD_BITS
        return pa.table(
            {
                "bucket": pa.array([key[0].as_py()] * shards, pa.int32()),
                "shard": pa.array(range(shards), pa.int32()),
                "high": pa.array([(keys[p] >> np.uint64(32)).astype(np.uint8).tobytes() for p in parts], pa.binary()),
                "low": pa.array([keys[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                "copies": pa.array([copies[p].astype(np.int32).tobytes() for p in parts], pa.binary()),
            }
        )

    def count(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        high, low, copies = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("high", np.uint8), ("low", np.uint32), ("copies", np.int32)))
        keys = _joined(high, low)
        _, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, copies)[place] if len(keys) else np.empty(0)
        ends = np.cumsum([0, *(len(x) // 4 for x in table.column("low").to_pylist())])
        kept = [np.flatnonzero(totals[a:b] > 1) + a for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table(
            {
                "bucket": table.column("bucket"),
                "shard": table.column("shard"),
                "high": pa.array([high[k].tobytes() for k in kept], pa.binary()),
                "low": pa.array([low[k].tobytes() for k in kept], pa.binary()),
                "totals": pa.array([np.minimum(totals[k], 2**31 - 1).astype(np.int32).tobytes() for k in kept], pa.binary()),
            }
        )

    sent = bucketed.groupBy("bucket").applyInArrow(send, "bucket int, shard int, high binary, low binary, copies binary")
    return sent.groupBy("shard").applyInArrow(count, "bucket int, shard int, high binary, low binary, totals binary")


def totals_in(recurring: pa.Table, hashes: np.ndarray, shards: int) -> np.ndarray:
    """How often each hash of a bucket occurs in the whole table, from the bucket's rows of `recurring_hashes`."""
    totals = np.ones(len(hashes), np.int32)
    shard = shards_of(hashes, shards)
    order = np.argsort(shard, kind="stable")
    at = np.searchsorted(shard[order], np.arange(shards + 1))
    for number, high, low, found in zip(*(recurring.column(c).to_pylist() for c in ("shard", "high", "low", "totals")), strict=True):
        if high:
            own, keys = order[at[number] : at[number + 1]], _joined(high, low)
            found, wanted = np.frombuffer(found, np.int32), hashes[own] >> _SHARD_BITS
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            totals[own] = np.where(keys[place] == wanted, found[place], 1)
    return totals
