import random

import numpy as np

from metrolens.llm import repeats
from metrolens.llm.suffixes import HashedText, sort_suffixes
from tests.llm.conftest import clash


def brute_kept(texts):
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - repeats.LEAST_BYTES + 1):
            part = raw[i : i + repeats.LEAST_BYTES]
            if part in seen:
                covered[i : i + repeats.LEAST_BYTES] = b"\1" * repeats.LEAST_BYTES
            seen.add(part)
        kept.append((bytes(b for b, c in zip(raw, covered, strict=True) if not c), len(covered.replace(b"\0", b" ").split())))
    return kept


def test_removal_equals_brute_force(documents, odd_texts):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9)))
    passages = [" ".join(word() for _ in range(draw.randint(10, 60))) for _ in range(12)]
    texts = [" ".join(draw.choice([word(), word(), word(), draw.choice(passages)]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += [t if t is None else t[:9000] for t in odd_texts] + ["ab" * 400, "x" + "ab" * 300, passages[0], passages[0][:99], "z" * 100, "z" * 101]
    rows = {r.doc_id: r for r in repeats.remove_repeats(clash(documents(texts), "bucket", "kept")).collect()}
    assert [(bytes(rows[i].kept), len(rows[i].spans)) for i in range(len(texts))] == brute_kept(texts)
    assert all(rows[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))


def test_rows_that_share_an_id_keep_their_first_copy(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice("abcdef") for _ in range(draw.randint(150, 400))) for _ in range(6)]
    rows = [(3, texts[0]), (3, texts[0]), (3, texts[1] + texts[0]), (1, texts[2]), (5, texts[3]), (5, texts[4]), (5, None), (7, texts[3]), (None, texts[5])]
    found = sorted((r.doc_id, bytes(r.kept), r.n_bytes) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect())
    ordered = sorted(((i, t or "") for i, t in rows if i is not None), key=lambda row: (row[0], row[1].encode()))
    expected = [(i, kept, len(t)) for (i, t), (kept, _) in zip(ordered, brute_kept([t for _, t in ordered]), strict=True)]
    assert found == sorted(expected)
    assert sum(kept == texts[0].encode() for _, kept, _ in found) == 1


def test_an_empty_table_gives_an_empty_one(documents):
    assert repeats.remove_repeats(documents(["x"]).where("false")).collect() == []


def test_suffix_sort_equals_plain_sort_of_each_list():
    draw = random.Random(2)
    text = bytes(draw.choice(b"ab") for _ in range(2000)) * 2
    at = np.array([draw.randrange(len(text)) for _ in range(3000)])
    lists = np.sort([draw.randrange(50) if i % 3 else 7 for i in range(3000)])
    padded = text + bytes(40)
    expected = sorted(range(3000), key=lambda i: (lists[i], padded[at[i] : at[i] + 40]))
    assert sort_suffixes(HashedText(text, 40), at, lists).tolist() == expected
