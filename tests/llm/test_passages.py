import random

from metrolens.llm import passages
from tests.llm.conftest import clash


def words(draw, n):
    return " ".join("".join(draw.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(draw.randint(2, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_shift_with_insertions(odd_texts):
    draw = random.Random(1)
    text = words(draw, 3000)
    for raw in [text.encode(), *((t or "").encode() for t in odd_texts), ("é" * 4000).encode()]:
        ends = passages.chunk_ends(raw).tolist()
        assert ends == sorted(set(ends)) and (ends[-1:] == [len(raw)] or not raw)
        parts = [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        assert b"".join(parts) == raw
        assert all(len(part.decode()) and len(part) <= passages.LONGEST_CHUNK + 4 for part in parts)
    chunks = lambda t: {t.encode()[a:b] for e in [passages.chunk_ends(t.encode()).tolist()] for a, b in zip([0, *e], e, strict=False)}
    before, after = chunks(text), chunks(text[:9000] + "inserted" + text[9000:])
    assert len(before - after) <= 3


def test_shared_passages_are_cut_once_and_clean_texts_stay(documents):
    draw = random.Random(2)
    passage = words(draw, 60)
    texts = [" ".join([words(draw, 80), passage, words(draw, 80)]) if i % 2 else words(draw, 200) for i in range(20)]
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(clash(documents(texts), "digest", "spans", "start")).collect()}
    assert len(rows) == 20 and rows[0].spans == "own spans"
    for i, text in enumerate(texts):
        if i % 2 == 0 or i == 1:
            assert rows[i].text == text and rows[i].removed_spans is None
        else:
            cut = len(text) - len(rows[i].text)
            assert 0.5 * len(passage) < cut <= len(passage) + 2


def test_short_passages_are_cut_to_their_last_byte(documents):
    draw = random.Random(3)
    shared = [words(draw, 51) for _ in range(150)]
    # The words beside the copies differ in every letter, so that a passage ends exactly where its text does.
    texts = [f"{words(draw, 60)} {beside} {passage} {beside} {words(draw, 60)}" for beside in ("one", "two") for passage in shared]
    rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(documents(texts)).collect()}
    assert all(rows[i] == texts[i] for i in range(150))
    assert [i for i in range(150) if rows[150 + i] != texts[150 + i].replace(shared[i] + " ", "")] == []


def test_rows_that_share_an_id(spark):
    draw = random.Random(7)
    passage, other = words(draw, 60), words(draw, 60)
    around = lambda shared: " ".join([words(draw, 50), shared, words(draw, 50)])
    first, second, third, fourth = around(passage), around(passage), around(other), around(other)
    # The first and the last copy of each passage lie in repeated rows; one id has two texts.
    rows = [(1, first), (1, first), (2, second), (3, third), (3, "short"), (4, fourth), (4, fourth), (None, first)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id or 0, r.text) for r in found)
    cut = lambda text, shared: len(text) - len(shared) - 2 <= len([t for t in kept if t[1][:40] == text[:40]][0][1]) < len(text) - 0.8 * len(shared)
    assert len(kept) == 8 and [t for i, t in kept if i < 2] == [first] * 3
    assert sorted(t for i, t in kept if i == 3) == sorted([third, "short"])
    assert cut(second, passage) and cut(fourth, other)
    assert kept[-1] == kept[-2]


def test_copies_missing_and_empty_texts(documents, odd_texts):
    rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(documents(odd_texts)).collect()}
    assert rows[0] is None and rows[1] == "" and rows[9] == ""
    # The long text starts over after a while.
    assert 0.4 * len(odd_texts[7]) < len(rows[7]) < 0.6 * len(odd_texts[7])
    assert passages.remove_repeated_passages(documents(["x"]).where("false")).collect() == []
