"""Near copies: documents that share most of their five-word shingles, found exactly.

1. Shingles that only one document has can't be shared. Each bucket of documents
   sends its distinct shingles to be counted and gets back those found elsewhere.
   Most documents then have too few shared ones to have any near copy.
2. The others are put into groups of similar documents. A group keeps the union of
   its members' shingles, which bounds what any of them can share with a document.
   A document visits the groups that share one of its rarest shingles, and only the
   groups whose bound suffices are opened and compared member by member.
3. Connected components over the links give each document its class.

Documents already known to be connected don't visit each other, so a large family
of near copies costs a visit per outlier and not one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.components import connected_components
from metrolens.llm.corpus import read_corpus
from metrolens.llm.recurring import bucket_count, in_buckets, recurring_hashes, totals_in
from metrolens.llm.words import buffers, gram_hashes, mix, word_hashes
from metrolens.workspace import checkpointed

SHINGLE_WORDS = 5
#: Two documents are near copies from this share of common shingles on, in percent of their union.
LEAST_PERCENT = 75
#: Members of a group at most, on average; a larger family is dealt over several groups.
GROUP_ROWS = 1000
#: Families of at least this size are first linked to a central member. Smaller ones are compared at once, with the same result.
FAMILY_ROWS = 16


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles text by text, and for each text their number; a shorter text is one shingle."""
    words, counts = word_hashes(texts)
    grams, runs = gram_hashes(words, counts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), runs)
    if len(short := np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))):
        ends = np.cumsum(counts)
        whole = [gram_hashes(words[ends[i] - counts[i] : ends[i]] + np.uint64(counts[i]), counts[i : i + 1], counts[i])[0] for i in short]
        grams, owner = np.concatenate([grams, *whole]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def _sets_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of a table's texts; only one buffer of texts is held in hashed form beside the result."""
    found = [shingle_sets(texts) for _, texts in buffers(x.as_py() for x in table.column("text").cast(pa.binary()))]
    return (np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found])) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))


def candidate_sets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, a digest of its set, and `shingles`, null unless it may have a near copy.

    `shingles` holds those that occur elsewhere too, the rarest first. At least as many of them
    as a near copy must share occur `reach` times or more.
    """
    buckets = bucket_count(docs)
    bucketed = in_buckets(docs, buckets)

    def choose(key: tuple[pa.Scalar], table: pa.Table, recurring: pa.Table) -> pa.Table:
        grams, counts = _sets_of(table)
        totals = totals_in(recurring, grams, buckets)
        ends = np.cumsum(counts)
        digests, reaches, rows = [], [], []
        for a, b in zip(ends - counts, ends, strict=True):
            own, often = grams[a:b], totals[a:b]
            digests.append(int(mix(own ^ np.uint64(b - a)).sum(dtype=np.uint64).astype(np.int64)))
            common, needed = np.flatnonzero(often > 1), -(-LEAST_PERCENT * (b - a) // 100)
            if len(common) and len(common) >= needed:
                common = common[np.lexsort((own[common], often[common]))]
                reaches.append(int(often[common[-needed]]))
                rows.append(own[common].astype(np.int64))
            else:
                reaches.append(0)
                rows.append(None)
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_shingles": pa.array(counts, pa.int64()),
                "digest": pa.array(digests, pa.int64()),
                "reach": pa.array(reaches, pa.int32()),
                "shingles": pa.array(rows, pa.list_(pa.int64())),
            }
        )

    recurring = recurring_hashes(bucketed, lambda table: _sets_of(table)[0], buckets)
    return bucketed.groupBy("bucket").cogroup(recurring.groupBy("bucket")).applyInArrow(choose, "doc_id long, n_shingles long, digest long, reach int, shingles array<long>")


def _linked(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= LEAST_PERCENT * (a + b - common)


def _least_hash(draw: int) -> Column:
    """The smallest of the shingles' hashes, different for each draw; near copies mostly have the same."""
    return F.array_min(F.transform("shingles", lambda shingle: F.xxhash64(shingle, F.lit(draw))))


def _family_links(sets: DataFrame) -> DataFrame:
    """Links from the members of large families to a central member, one whose shingles the others share most."""
    keyed = sets.select("doc_id", "own", F.posexplode("least").alias("draw", "key"))
    families = keyed.groupBy("draw", "key").agg(F.min(F.struct("own", "doc_id"))["doc_id"].alias("centre"), F.count("*").alias("members")).where(F.col("members") >= FAMILY_ROWS)
    pairs = keyed.join(families, ["draw", "key"]).where("doc_id != centre").select("doc_id", "centre").distinct()
    centres = pairs.select(F.col("centre").alias("doc_id")).distinct().join(sets, "doc_id").select(F.col("doc_id").alias("centre"), F.col("n_shingles").alias("centre_n"), F.col("shingles").alias("centre_shingles"))
    compared = pairs.join(sets, "doc_id").join(centres, "centre")
    return compared.where(_linked(F.size(F.array_intersect("shingles", "centre_shingles")), F.col("n_shingles"), F.col("centre_n"))).select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a table's rows and the number of the row that each belongs to."""
    lists = table.column("shingles").combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _open_groups(key: tuple[pa.Scalar], members: pa.Table, visitors: pa.Table) -> pa.Table:
    """Compare each visitor with a group's members if the group's union has enough of its shingles."""
    if not visitors.num_rows:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    held, owner = _flat(members)
    ids, sizes = members.column("member_id").to_numpy(), members.column("member_shingles").to_numpy()
    order = np.argsort(held, kind="stable")
    union, starts = np.unique(held[order], return_index=True)
    ends = np.append(starts[1:], len(held))
    links = []
    asked, asker = _flat(visitors)
    at = np.searchsorted(asker, np.arange(1, visitors.num_rows))
    for own, n, doc, connected in zip(np.split(asked, at), *(visitors.column(c).to_pylist() for c in ("n_shingles", "doc_id", "connected")), strict=True):
        place = np.minimum(np.searchsorted(union, own), len(union) - 1)
        place = place[union[place] == own]
        if 100 * len(place) < LEAST_PERCENT * n:
            continue
        lengths = ends[place] - starts[place]
        postings = np.repeat(starts[place] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[order[postings]], minlength=len(ids))
        near = ids[(100 * common >= LEAST_PERCENT * (sizes + n - common)) & (ids != doc)]
        # The members of a connected group are linked among each other already.
        links += [(doc, other) for other in (near[:1] if connected else near)]
    return pa.table({"a": pa.array([int(a) for a, _ in links], pa.int64()), "b": pa.array([int(b) for _, b in links], pa.int64())})


def _group_links(sets: DataFrame, known: DataFrame) -> DataFrame:
    """All links that connect documents which aren't known to be connected."""
    placed = sets.select("doc_id", F.col("least")[0].alias("least")).join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("family", F.coalesce("component", "least"))
    sizes = placed.groupBy("component", "family").agg(F.count("*").alias("members")).toDF("_component", "_family", "members")
    same_family = F.col("component").eqNullSafe(F.col("_component")) & (F.col("family") == F.col("_family"))
    # Groups in order of their component's size: the smaller component visits the larger.
    weight = F.lpad(F.when(F.col("component").isNull(), 0).otherwise(F.col("members")).cast("string"), 12, "0")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / GROUP_ROWS))
    groups = placed.join(sizes, same_family).select("doc_id", "component", F.concat_ws(":", weight, "family", part).alias("group"))
    grouped = sets.select("doc_id", "n_shingles", "shingles").join(groups, "doc_id")

    # Two sets that are near copies share one of their rarest shingles: all but the last `needed - 1` of each.
    needed = F.ceil(F.col("n_shingles") * LEAST_PERCENT / 100)
    rarest = grouped.select("doc_id", "group", "component", F.explode(F.slice("shingles", F.lit(1), (F.size("shingles") - needed + 1).cast("int"))).alias("shingle"))
    hosts = rarest.select("shingle", F.col("group").alias("host"), F.col("component").alias("host_component")).distinct()
    new = (F.col("group") <= F.col("host")) & (F.col("component").isNull() | F.col("host_component").isNull() | (F.col("component") != F.col("host_component")))
    visits = rarest.join(hosts, "shingle").where(new).select("doc_id", F.col("host").alias("group"), F.col("host_component").isNotNull().alias("connected")).distinct()
    visitors = visits.join(sets.select("doc_id", "n_shingles", "shingles"), "doc_id")
    # The new names keep the two sides of the cogroup apart, which come from one table.
    members = grouped.select("doc_id", "n_shingles", "shingles", "group").toDF("member_id", "member_shingles", "shingles", "host")
    return members.groupBy("host").cogroup(visitors.groupBy("group")).applyInArrow(_open_groups, "a long, b long")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents with equal sets are compared once. A document without words has an
    empty set and is its own class. Rows without a doc_id are left out.
    """
    sets = checkpointed(candidate_sets(docs.where("doc_id is not null")))
    alike = sets.where("n_shingles > 0 and reach > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("reach").alias("reach"))
    # Where enough shingles occur in the copies alone, there is no other text to compare with.
    compared = alike.where("reach > copies").select(F.col("first").alias("doc_id"))
    own = (F.col("n_shingles") - F.size("shingles")).alias("own")
    distinct = checkpointed(sets.join(compared, "doc_id", "left_semi").select("doc_id", "n_shingles", "shingles", own, F.array(*map(_least_hash, range(3))).alias("least")))
    family = checkpointed(_family_links(distinct))
    links = family.union(_group_links(distinct, connected_components(family)))
    classes = connected_components(links).withColumnRenamed("node", "first")
    placed = sets.select("doc_id", "n_shingles", "digest").join(alike.select("digest", "n_shingles", "first"), ["digest", "n_shingles"], "left")
    return placed.join(classes, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(read_corpus(spark, data_dir).select("doc_id", "text"))
