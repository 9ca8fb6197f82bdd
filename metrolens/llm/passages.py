"""Removal of repeated passages by content-defined chunks.

A text is cut where a rolling hash over the last sixteen bytes is lower than at all
places near it, so equal passages are cut alike wherever they stand, and an insertion
shifts only the chunks that it touches. Of equal chunks the one in the smallest
document (then the earliest) stays. Chunks are compared by a 128-bit digest. A passage
begins and ends inside chunks that differ, so each run of repeated chunks is then
compared with its first copy byte by byte beyond both ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.llm.corpus import read_corpus
from metrolens.llm.words import buffers
from metrolens.workspace import checkpointed

#: A chunk ends where the hash is the lowest of this many places on either side, so it is longer than that, and about twice as long on average.
NEAR = 32
#: Equal texts are cut alike from this many bytes after their beginning to as many before their end.
_UNSETTLED = NEAR + 16
#: A stretch without any cut, such as one repeated letter, is divided at this length.
LONGEST_CHUNK = 1024
#: Shorter repeats are common phrases and stay.
LEAST_PASSAGE = 120

_GEAR = np.random.default_rng(64_003).integers(0, 1 << 16, 256, dtype=np.uint16)
#: A document is told by its id and a hash of its text, so that rows which share an id don't mix.
_DOCUMENT = T.StructType([T.StructField("id", T.LongType()), T.StructField("version", T.LongType())])
_CHUNKS = T.StructType([T.StructField("_document", _DOCUMENT), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("digest", T.BinaryType())])


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end, the text's own end included; characters stay whole."""
    if not text:
        return np.empty(0, np.int64)
    values = np.frombuffer(text, np.uint8)
    rolling = _GEAR[values]
    for shift in (1, 2, 4, 8):
        rolling[shift:] += rolling[:-shift] << np.uint16(shift)
    starts_character = (values & 0xC0) != 0x80
    rolling[:-1][~starts_character[1:]] = np.iinfo(np.uint16).max
    cuts = np.empty(0, np.int64)
    if len(text) > 2 * NEAR:
        lowest, width = rolling, 1
        while width < NEAR:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        here = rolling[NEAR:-NEAR]
        cuts = np.flatnonzero((here < lowest[: len(here)]) & (here <= lowest[NEAR + 1 :])) + NEAR + 1
    ends = np.append(cuts, len(text))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > LONGEST_CHUNK:
        at = np.flatnonzero(starts_character)
        more = np.concatenate([np.arange(end - gap + LONGEST_CHUNK, end, LONGEST_CHUNK) for end, gap in zip(ends, gaps, strict=True) if gap > LONGEST_CHUNK])
        ends = np.union1d(ends, at[np.searchsorted(at, more, "right") - 1])
        ends = ends[ends > 0]
    return ends


def with_documents(docs: DataFrame) -> DataFrame:
    """Adds the column `_document`, null where there is no doc_id."""
    return docs.withColumn("_document", F.when(F.col("doc_id").isNotNull(), F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))))


def text_chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of every `_document`: its byte range and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers(x.as_py() for x in batch.column("text").cast(pa.binary())):
                ends = [chunk_ends(text) for text in texts]
                starts = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]
                digests = [blake2b(text[a:b], digest_size=16).digest() for text, s, e in zip(texts, starts, ends, strict=True) for a, b in zip(s.tolist(), e.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_document").take(pa.array(np.repeat(np.arange(first, first + len(texts)), [len(e) for e in ends]))),
                        pa.array(np.concatenate(starts), pa.int32()),
                        pa.array(np.concatenate(ends), pa.int32()),
                        pa.array(digests, pa.binary()),
                    ],
                    ["_document", "start", "end", "digest"],
                )

    return docs.select("_document", "text").mapInArrow(cut, _CHUNKS)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of chunks that repeat earlier ones: one row per end of a run.

    `at` is where the run of `_document` begins (`after` is false) or ends (`after` is true), and
    `source` and `source_at` are the same place in the first copy of the chunk that lies there.

    A digest that one third of all documents share is counted before the shuffle,
    and adaptive execution splits its rows in the join.
    """
    chunks = text_chunks(docs)
    first = chunks.groupBy("digest").agg(F.min(F.struct("_document", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = chunks.join(first, "digest").where(F.struct("_document", "start") > F.col("first")).select("_document", "start", "end", "first")
    # Rows that are equal in id and text have equal chunks, which count once.
    later = later.repartition("_document").distinct()
    per_document = Window.partitionBy("_document").orderBy("start")
    begins = F.coalesce(F.lag("end").over(per_document) != F.col("start"), F.lit(True))
    ends = F.coalesce(F.lead("start").over(per_document) != F.col("end"), F.lit(True))
    place = lambda after, at, source_at: F.struct(F.lit(after).alias("after"), at.alias("at"), F.col("first._document").alias("source"), source_at.alias("source_at"))
    head = F.when(F.col("begins"), place(False, F.col("start"), F.col("first.start")))
    tail = F.when(F.col("ends"), place(True, F.col("end"), F.col("first.start") + F.col("end") - F.col("start")))
    marked = later.withColumns({"begins": begins, "ends": ends}).where("begins or ends")
    return marked.select("_document", F.explode(F.array(head, tail)).alias("place")).where("place is not null").select("_document", "place.*")


def _beside(text: bytes, places: list[dict]) -> list[bytes]:
    """What stands before or after each place, as far as an equal text can go on without sharing a whole chunk."""
    ends = np.concatenate([[0], chunk_ends(text)])
    found = []
    for place in places:
        at = place["source_at"]
        if place["after"]:
            found.append(text[at : ends[min(np.searchsorted(ends, at, "right"), len(ends) - 1)] + _UNSETTLED])
        else:
            found.append(text[max(ends[max(np.searchsorted(ends, at) - 1, 0)] - _UNSETTLED, 0) : at])
    return found


def _surroundings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The text beside each place of a first copy that `runs` name, once for all of its copies."""
    wanted = runs.groupBy(F.col("source").alias("_passage_doc")).agg(F.collect_set(F.struct("after", "source_at")).alias("_places"))
    # A left join on the same columns as in the removal, so that the texts are shuffled once for both.
    joined = docs.join(wanted, F.col("_document") == F.col("_passage_doc"), "left").drop("_passage_doc")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, wanted = (batch.column(batch.schema.get_field_index(name)) for name in ("_document", "text", "_places"))
            for i in np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False)).tolist():
                places = wanted[i].as_py()
                columns = [[ids[i].as_py()] * len(places), [p["after"] for p in places], [p["source_at"] for p in places], _beside(texts[i].as_py().encode(), places)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (ids.type, pa.bool_(), pa.int32(), pa.binary()), strict=True)], ["source", "after", "source_at", "beside"])

    return joined.mapInArrow(read, "source struct<id: long, version: long>, after boolean, source_at int, beside binary")


def _equal_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common from their beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)) if n else []
    return int(differ[0]) if len(differ) else n


def _whole_words(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The range without words that it has only a part of, or at least without parts of characters where no space is near."""
    if start and not text[start - 1 : start].isspace():
        space = re.search(rb"\s+", text[start : min(start + NEAR, end)])
        start += space.end() if space else 0
    if end < len(text) and not re.search(rb"\s", text[end - 1 : end + 1]):
        space = re.search(rb"\s\S*\Z", text[max(end - NEAR, start) : end])
        end = max(end - NEAR, start) + space.start() + 1 if space else end
    while start < len(text) and text[start] & 0xC0 == 0x80:
        start += 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def extended_spans(text: bytes, places: list[dict]) -> list[dict]:
    """Byte ranges of the repeated passages, from the ends of the runs in order and the text beside their first copies."""
    found = []
    for head, tail in zip(places[::2], places[1::2], strict=True):
        before, after = head["beside"], tail["beside"]
        start = head["at"] - _equal_bytes(text[max(head["at"] - len(before), 0) : head["at"]][::-1], before[::-1])
        end = tail["at"] + _equal_bytes(text[tail["at"] : tail["at"] + len(after)], after)
        while found and start <= found[-1][1]:
            earlier = found.pop()
            start, end = min(start, earlier[0]), max(end, earlier[1])
        found.append((start, end))
    whole = [_whole_words(text, *span) for span in found if span[1] - span[0] >= LEAST_PASSAGE]
    return [{"start": start, "end": end} for start, end in whole if start < end]


def remove_repeated_passages(docs: DataFrame, spans: str = "removed_spans") -> DataFrame:
    """Every document with its repeated passages cut from `text`, and their byte ranges in the column `spans`.

    Rows without a `doc_id` stay as they are, as do null and empty texts. Rows that share one are
    documents of their own if their texts differ; equal ones are treated alike, so that neither
    loses what only they hold. Other columns stay.
    """
    kept = with_documents(docs.drop(spans))
    runs = checkpointed(repeated_runs(kept.where("_document is not null")))
    places = runs.join(_surroundings(kept, runs), ["source", "after", "source_at"])
    found = places.groupBy(F.col("_document").alias("_passage_doc")).agg(F.sort_array(F.collect_set(F.struct("at", "after", "beside"))).alias("_places"))
    # As the last two columns, the documents and their places are easily left out of the result.
    joined = kept.join(found, F.col("_document") == F.col("_passage_doc"), "left").drop("_passage_doc")
    schema = T.StructType([*kept.schema[:-1], T.StructField(spans, T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, last = batch.schema.get_field_index("text"), batch.num_columns - 2
            texts = batch.column(at).to_pylist()
            removed = [extended_spans(text.encode(), places) or None if places else None for text, places in zip(texts, batch.column(last + 1).to_pylist(), strict=True)]
            texts = [_without(text, found) if found else text for text, found in zip(texts, removed, strict=True)]
            columns = [*batch.columns[:last], pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:last], spans])

    return joined.mapInArrow(cut, schema)


def _without(text: str, spans: list[dict]) -> str:
    raw = text.encode()
    ends = [0, *(s["end"] for s in spans)]
    starts = [*(s["start"] for s in spans), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(ends, starts, strict=True)).decode()


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages from every document: bytes before and after, removed runs, and a digest of what stays."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_removed"),
        F.coalesce(F.size("removed_spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
