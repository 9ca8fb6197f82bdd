"""Mixing sources to target weights by balanced sampling.

A source whose target is m times its size gives every document floor(m) whole
copies; the cube method decides which documents give one more. Their inclusion
probabilities start at the fraction of m and move, three documents at a time,
along the direction that leaves the expected number of documents and of words
unchanged, until all but two are 0 or 1. Documents of like size are decided
together, long ones first: the two that stay open are then rounded, and the words
this adds or misses are made up for by the shorter documents that follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus

#: Source weights in the order of the sources' names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents per block of the sampling, on average.
BLOCK_ROWS = 4096
_MIX = {"doc_id": "long", "source": "string", "size": "long", "source_size": "long", "target": "double", "copies": "int"}
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a whole text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, no source above `most` times its own size.

    Sources take the weights in order of code points, the null source last. What a
    full source can't take is shared by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), list(order), {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def move_to_corners(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1 while their sum and their size-weighted sum stay; at most two stay between."""
    chances = chances.tolist()
    sizes, draws = sizes.tolist(), draws.tolist()
    held: list[int] = []
    for i, chance in enumerate(chances):
        if not 1e-9 < chance < 1 - 1e-9:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        up = min(((1 - chances[k]) / w if w > 0 else -chances[k] / w) for k, w in zip(held, way, strict=True) if w)
        down = min((chances[k] / w if w > 0 else (chances[k] - 1) / w) for k, w in zip(held, way, strict=True) if w)
        step = up if draws[i] * (up + down) < down else -down
        for k, w in zip(held, way, strict=True):
            chances[k] = min(1.0, max(0.0, chances[k] + step * w))
        held = [k for k in held if 1e-9 < chances[k] < 1 - 1e-9]
    return np.round(np.array(chances), 9)


def sample_balanced(chance: float, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Take (1) or leave (0) each document, so that their number and words come near `chance` times the total."""
    taken, excess = np.zeros(len(sizes)), 0.0
    classes = np.frexp(sizes)[1]
    for size_class in np.unique(classes)[::-1]:
        at = np.flatnonzero(classes == size_class)
        rest = sizes[classes <= size_class].sum()
        chances = move_to_corners(np.full(len(at), np.clip(chance - excess / rest if rest else chance, 0, 1)), sizes[at], draws[at])
        still_open = np.flatnonzero((chances > 0) & (chances < 1))
        excess += ((chances - chance) * sizes[at]).sum()
        for i in still_open:
            up, down = excess + (1 - chances[i]) * sizes[at[i]], excess - chances[i] * sizes[at[i]]
            take = abs(up) < abs(down) or (abs(up) == abs(down) and draws[at[i]] < chances[i])
            excess, chances[i] = (up, 1.0) if take else (down, 0.0)
        taken[at] = chances
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of `docs`, also for null or repeated ids: doc_id, source,
    size (words), source_size, target (words to take from its source) and copies
    (0 to 3). An empty table gives an empty mix.
    """
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    totals = {row["source"]: row["size"] for row in per_source}
    blocks = {row["source"]: -(-row["documents"] // BLOCK_ROWS) for row in per_source}
    targets = source_targets(totals, weights)
    spark = docs.sparkSession
    # One row per source; the numbers stand in for the names, so that the null source joins too.
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    sources = spark.createDataFrame(
        [(i, s, blocks[s], totals[s], targets[s], min(targets[s] / totals[s], float(MOST_COPIES)) if totals[s] else 0.0) for i, s in enumerate(order)],
        "mix_source int, named string, blocks long, source_size long, target double, times double",
    )
    placed = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["named"])).drop("named")
    # Equal draws come from copies of one row only, so that reruns agree whatever the order of the rows.
    draw = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    block = F.pmod(F.xxhash64("size", "doc_id"), F.col("blocks"))
    rows = placed.withColumns({"draw": draw, "block": block})

    def sample(block: pa.Table) -> pa.Table:
        block = block.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        whole, chance = divmod(block.column("times")[0].as_py(), 1)
        more = sample_balanced(chance, block.column("size").to_numpy().astype(float), block.column("draw").to_numpy())
        return block.append_column("copies", pa.array((whole + more).astype(np.int32))).select(list(_MIX))

    return rows.groupBy("mix_source", "block").applyInArrow(sample, ", ".join(f"{name} {kind}" for name, kind in _MIX.items()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: the words that the mix takes from each, repeats counted."""
    mixed = mix_sources(read_corpus(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
