import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from metrolens.llm import fingerprints
from tests.llm.conftest import clash


def hashes_of(docs):
    return fingerprints.fingerprint_texts(docs, fingerprints.lexicon(docs, docs.count()))


def code(term):
    return xxhash.xxh64_intdigest(term.encode(), seed=42)


def slot(term):
    return code(term) % fingerprints.SLOTS


def slots_of(words):
    """The slots whose bit is set in a lexicon."""
    return {64 * i + bit for i, bits in enumerate(words.first().lexicon) for bit in range(64) if bits >> bit & 1}


def test_hashes_tell_sets_of_terms_apart(documents, odd_texts, sample):
    """Two texts have equal hashes in a subset just where they have the same terms of it."""
    texts = [*odd_texts, *(r.text for r in sample.limit(60).collect())]
    docs = clash(documents(texts), "term", "code", "lexicon", "hashes")
    terms = [set(re.split(r"[^\w]+|_", (text or "").lower())) - {""} for text in texts]
    counts = Counter(s for held in terms for s in {slot(t) for t in held})
    band = {s for s, n in counts.items() if n * fingerprints.RAREST >= len(texts) and n * fingerprints.COMMONEST <= len(texts)}
    words = fingerprints.lexicon(docs, len(texts))
    assert slots_of(words) == band and len(band) > 100
    rows = {r.doc_id: r.hashes for r in fingerprints.fingerprint_texts(docs, words).collect()}
    assert len(rows) == len(texts)
    chosen = [{code(t) for t in held if slot(t) in band} or {code(t) for t in held} for held in terms]
    subsets = [(20 + 10 * n, parts, part) for n, parts in enumerate(fingerprints.DEALINGS) for part in range(fingerprints.SUBSETS_EACH)]
    inside = [[frozenset(c for c in held if (c >> shift) % parts == part) for shift, parts, part in subsets] for held in chosen]
    assert len(rows[0]) == len(subsets) == 48
    for n in range(len(subsets)):
        by_terms = {}
        for i, held in enumerate(inside):
            if any(held):
                assert (rows[i][n] == 0) == (not held[n])
                assert by_terms.setdefault(held[n], rows[i][n]) == rows[i][n]
            else:
                assert rows[i][n] > 0
        # 16-bit hashes of so few sets seldom meet.
        assert len(set(by_terms.values())) >= 0.9 * len(by_terms)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "some words of a text"), (1, "some words of a text"), (1, "other words"), (2, "some words of a text"), (3, None), (4, ""), (None, "other words")]
    docs = spark.createDataFrame(rows * 1 + [(10 + i, f"filler {i}") for i in range(40)], "doc_id long, text string")
    found = {}
    for r in hashes_of(docs).where("doc_id < 5 or doc_id is null").collect():
        found.setdefault(r.doc_id, set()).add(tuple(r.hashes))
    assert len(found[1]) == 2 and found[2] | found[None] == found[1] and found[3] == found[4]


def test_lexicon_leaves_out_common_and_single_terms(spark):
    docs = spark.createDataFrame([(i, f"the term{i % 100} only{i}") for i in range(5000)], "doc_id long, text string")
    assert slots_of(fingerprints.lexicon(docs, 5000)) == {slot(f"term{i}") for i in range(100)}


def test_texts_outside_the_lexicon_are_told_by_all_their_terms(spark):
    """Common texts make the lexicon; the rare ones share no word with it and differ in one word or in all."""
    rare = [f"rare{i}" for i in range(60)]
    texts = [" ".join(rare), " ".join([*rare[1:], "changed"]), " ".join(f"other{i}" for i in range(60)), "?!", "?", "single", "lonely"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)] + [(100 + i, f"word{i % 50} word{i % 49}") for i in range(6000)], "doc_id long, text string")
    found = {r.doc_id: r.hashes for r in hashes_of(docs).where("doc_id < 100").collect()}
    pairs = spark.createDataFrame([(found[a], found[b]) for a, b in ((0, 1), (0, 2), (3, 4), (5, 6))], "a array<int>, b array<int>")
    near, *apart = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near > 0.8 and max(apart) < 0.1


def test_likeness_of_texts_without_terms(spark):
    frame = spark.createDataFrame([([0, 0], [0, 0]), ([0, 5], [4, 5]), ([1, 0], [2, 0])], "a array<int>, b array<int>")
    assert [r[0] for r in frame.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.5, 0.0]


def test_an_empty_table_gives_an_empty_one(documents):
    assert hashes_of(documents(["x"]).where("false")).collect() == []
