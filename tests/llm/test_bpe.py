import itertools
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metrolens.llm import bpe
from tests.llm.conftest import clash

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(FILE)


def test_ids_and_round_trip_equal_the_tokenizers_library(sample, documents, odd_texts, reference):
    spaced = ["a  b", " \n a", "x \n\n y ", "don't we'LL", "tab\t tab \t", "aaaa" * 99, "  "]
    for docs in (sample.select("doc_id", "text"), documents(odd_texts + spaced).select("doc_id", "text")):
        rows = bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE).collect()
        assert len(rows) == docs.count()
        for row in rows:
            ids = reference.encode(row.text or "", add_special_tokens=False).ids
            assert row.token_ids == ids
            assert row.decoded == reference.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_a_full_memory_starts_afresh(reference, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    with open(FILE, encoding="utf-8") as file:
        automaton = bpe.TokenAutomaton(file.read())
    text = "some words that come again and again, some words that don't"
    assert memoryview(automaton.encode(text)).cast("i").tolist() == reference.encode(text).ids
    assert len(automaton) <= 3


def test_other_columns_stay_and_clashing_ones_are_replaced(documents):
    docs = clash(documents(["a b"]), "token_ids", "decoded", "ids")
    row = bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE).first()
    assert row.decoded == "a b" and row.ids == "own ids" and row.lang == "en"


def test_an_empty_table_gives_an_empty_one(documents):
    assert bpe.encode_texts(documents(["x"]).where("false"), FILE).collect() == []


def test_encoding_tells_whether_texts_come_back(documents, odd_texts):
    rows = bpe.encode_texts(documents(odd_texts), FILE, round_trip="same").collect()
    assert len(rows) == len(odd_texts) and all(r.same for r in rows)


@pytest.fixture(scope="module")
def automaton():
    with open(FILE, encoding="utf-8") as file:
        return bpe.TokenAutomaton(file.read())


def test_words_are_walked_by_tokens_and_not_by_bytes(automaton, reference):
    automaton.arcs.clear()
    words = [" " + "".join(parts) for parts in itertools.product(("anth", "oured", "tion"), ("shwh", "ningly", "erea"), ("blest", "inon", "haps"))]
    ids = [automaton.encode_word(word.encode()) for word in words]
    assert ids == [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert len(automaton.arcs) <= len({pair for word in ids for pair in itertools.pairwise(word)}) * 3


def test_rows_decode_alone(automaton, reference):
    bytes_alone = [automaton.states[bytes([b])] for b in "é".encode()]
    rows = pa.array([[5, 6], None, [], bytes_alone[:1], bytes_alone[1:], bytes_alone], pa.list_(pa.int32()))
    for some in (rows, rows.slice(1), rows.slice(2, 1), rows.slice(0, 3), rows.slice(0, 0)):
        assert automaton.decode_rows(some).to_pylist() == [reference.decode(ids or [], skip_special_tokens=False) for ids in some.to_pylist()]
