import random
from collections import Counter

import pytest

from metrolens.llm import near_copies
from metrolens.llm.components import connected_components
from tests.llm.conftest import clash


def brute_classes(texts):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for text in texts:
        words = (text or "").encode().translate(lower).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    smallest = list(range(len(texts)))

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                first, second = sorted((root(i), root(j)))
                smallest[second] = first
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def families(draw, n, size, words, changes):
    """Texts made up for the test: families of near copies with a few words changed, around a passage that all share."""
    passage = [f"p{i}" for i in range(20)]
    for f in range(n):
        base = [f"w{draw.randrange(5000)}" for _ in range(words)]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, changes)):
                copy[draw.randrange(words)] = f"x{draw.randrange(10**6)}"
            yield " ".join([*copy, *passage] if f % 2 else copy)


@pytest.mark.parametrize(("group_rows", "family_rows"), [(1000, 16), (7, 4)])
def test_classes_equal_brute_force(documents, odd_texts, monkeypatch, group_rows, family_rows):
    monkeypatch.setattr(near_copies, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(near_copies, "FAMILY_ROWS", family_rows)
    draw = random.Random(3)
    texts = [*odd_texts, *families(draw, 12, 4, 60, 5), *families(draw, 2, 60, 90, 9), "One", "a b c d e", "A b c d e", "a b c d e f g h", "b c d e f g h"]
    rows = near_copies.near_copy_classes(clash(documents(texts), "shingles", "component", "bucket")).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert [found[i] for i in range(len(texts))] == brute_classes(texts)
    assert max(Counter(c for _, c in found.values()).values()) > 20


def test_an_empty_table_gives_an_empty_one(documents):
    assert near_copies.near_copy_classes(documents(["x"]).where("false")).collect() == []


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(300, 301), (301, 302), (302, 300), (302, 302)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 260)} | {i: 300 for i in range(300, 303)}
