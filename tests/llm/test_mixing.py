import numpy as np
import pytest

from metrolens.llm import mixing
from tests.llm.conftest import clash


def test_targets_share_everything_and_stop_at_three_times_the_size():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 50, "é": 0})
    assert targets["a"] == 30 and targets["é"] == 0
    # "b" weighs 2 and the null source, last of four, weighs 5 again.
    assert targets["b"] == pytest.approx(130 * 2 / 7) and targets[None] == pytest.approx(130 * 5 / 7)
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"a": 0}) == {"a": 0}


def test_cube_steps_keep_both_totals():
    random = np.random.default_rng(3)
    sizes = random.integers(0, 500, 999).astype(float)
    moved = mixing.move_to_corners(np.full(999, 0.3), sizes, random.random(999))
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(0.3 * 999, abs=1e-3)
    assert moved @ sizes == pytest.approx(0.3 * sizes.sum(), rel=1e-5)


def test_inclusion_is_fair_over_many_draws():
    random = np.random.default_rng(4)
    sizes = np.array([5, 9, 9, 20, 40, 41, 42, 43, 60, 61.0])
    taken = np.mean([mixing.move_to_corners(np.full(10, 0.4), sizes, random.random(10)).round() for _ in range(4000)], axis=0)
    assert np.abs(taken - 0.4).max() < 0.12


def test_sources_come_near_their_targets_and_reruns_agree(documents, odd_texts):
    random = np.random.default_rng(5)
    texts = [*odd_texts, *(" ".join(["w"] * int(n)) for n in random.lognormal(4, 1, 3000))]
    docs = clash(documents(texts, source=lambda i: None if i % 4 == 0 else f"src{i % 3}"), "copies", "block", "size")
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == len(texts) and rows["copies"].between(0, 3).all()
    assert rows.set_index("doc_id")["size"].sort_index().tolist() == [len((t or "").encode().split()) for t in texts]
    per_source = rows.assign(taken=rows["copies"] * rows["size"]).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(per_source) == 4
    assert ((per_source["taken"] - per_source["target"]).abs() < 0.01 * per_source["target"]).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert again.set_index("doc_id")["copies"].sort_index().equals(rows.set_index("doc_id")["copies"].sort_index())


def test_an_empty_table_gives_an_empty_mix(documents):
    assert mixing.mix_sources(documents(["x"]).where("false")).collect() == []
