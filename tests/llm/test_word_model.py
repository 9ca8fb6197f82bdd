import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from metrolens.llm import word_model
from tests.llm.conftest import clash


def tokens_of(text):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return [*(text or "").encode().translate(lower).split(), "end"]


def brute_model(texts, order):
    """Interpolated modified Kneser-Ney over plain dictionaries."""
    runs = {order: Counter(tuple(w[i : i + order]) for t in texts for w in [["start"] * (order - 1) + tokens_of(t)] for i in range(len(w) - order + 1))}
    for n in range(order - 1, 0, -1):
        runs[n] = Counter(run[1:] for run in runs[n + 1])
    taken = {n: word_model.discounts(np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])) for n, counts in runs.items()}
    following = {n: {} for n in runs}
    for n, counts in runs.items():
        for run, c in counts.items():
            following[n].setdefault(run[:-1], []).append(c)

    def chance(before, word):
        n = len(before) + 1
        lower = chance(before[1:], word) if before else 1 / (len(runs[1]) + 1)
        if not (found := following[n].get(tuple(before))):
            return lower
        own = runs[n][*before, word]
        return (own - taken[n][min(own, 3)] + sum(taken[n][min(c, 3)] for c in found) * lower) / sum(found)

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model(documents, odd_texts, monkeypatch, order):
    monkeypatch.setattr(word_model, "COUNTED_BYTES", 500)
    odd = [t if t is None else t[:2000] for t in odd_texts]
    training = [*odd, *("the cat sat on the mat the end", "The dog sat", "a cat and a dog", "the cat")] * 2
    texts = [*training[:20], "unknown words sat here", "the cat sat on a dog"]
    model = word_model.train(clash(documents(training), "shard", "counts"), order)
    chance = brute_model(training, order)
    counted = Counter(w for t in training for w in tokens_of(t))
    total = sum(counted.values())
    for row in word_model.score_texts(documents(texts), model).collect():
        tokens = tokens_of(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, model.tokens) == (len(tokens), sum(counted[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counted[w] + 0.5) / (total + 0.5 * (len(counted) + 1))) for w in tokens))
        assert row.score == pytest.approx(sum(math.log10(chance((["start"] * (order - 1) + tokens)[i : i + order - 1], word)) for i, word in enumerate(tokens)))


def test_chances_add_up_to_one():
    texts = ["a b c", "a b", "b c a b", "c c", "a d", "e", "f g a", "b b b"]
    chance = brute_model(texts, 3)
    words = [b"a", b"b", b"c", b"d", b"e", b"f", b"g", "end", "unknown"]
    for before in ([b"a", b"b"], ["start", "start"], ["start", b"b"], ["never", b"c"], ["never", "never"]):
        assert sum(chance(before, w) for w in words) == pytest.approx(1)


def test_the_word_before_the_last_counts(documents):
    texts = ["red cat sleeps", "blue cat runs"] * 20
    model = word_model.train(documents(texts))
    scores = {r.doc_id: r.score for r in word_model.score_texts(documents(["red cat sleeps", "red cat runs"]), model).collect()}
    assert scores[0] > scores[1] + 0.5


def test_empty_training_and_empty_tables(documents, odd_texts):
    docs = documents(odd_texts)
    model = word_model.train(docs.where("false"))
    rows = word_model.score_texts(docs, model).collect()
    assert len(rows) == len(odd_texts) and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    assert word_model.score_texts(docs.where("false"), word_model.train(docs)).collect() == []


def test_a_stored_model_takes_few_bytes_for_each_token(documents):
    chosen = random.Random(5)
    # Made-up words in random order, so that hardly any run occurs twice.
    texts = [" ".join(f"w{int(5000 * chosen.random() ** 3)}" for _ in range(500)) for _ in range(300)]
    model = word_model.train(documents(texts))
    assert sum(file.stat().st_size for file in Path(model.folder).glob("*.npy")) < 20 * model.tokens
