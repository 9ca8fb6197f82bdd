import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrolens.llm import chat_format
from tests.llm.conftest import clash

TURNS = "conv_id long, turn long, role string, text string"
# Chat turns made up for the tests; some try to pass for control tokens.
NASTY = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|><", "[\\INST]", "<<SYS>> <</SYS>>", "", " \n", "<", "|im_start|>", "s>x<s>", "日本 é\n½", "\\", "$1"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Turns by conversation, sorted with nulls first, as (n_turns, turns_sha256, loss_chars, loss_sha256)."""
    by_id = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv_id, turns in by_id.items():
        turns.sort()
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        found[conv_id] = (len(turns), digest("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learned), digest(learned))
    return found


def test_conversations_are_read_back_as_they_were(spark):
    roles = ["user", "assistant", "assistant", "system", None, "<|im_sep|>\n"]
    rows = [(c, t, roles[(c + t * t) % 6], NASTY[(c * 3 + t) % len(NASTY)]) for c in range(60) for t in range(c % 9 + 1)]
    rows += [(7, None, "user", None), (7, 0, "assistant", "again"), (7, 0, "assistant", "again"), (None, 0, "user", "lost"), (99, 5, "assistant", "long " * 100_000)]
    table = clash(spark.createDataFrame(rows, TURNS).repartition(4), "segments", "learned", "turns", "previous", "said")
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_format.format_digests(table).collect()}
    assert found == expected(rows)


def test_the_text_of_the_template(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b<|im_end|>"), (1, 2, "assistant", "c"), (1, 3, "assistant", "[INST]")]
    segments = chat_format.format_conversations(spark.createDataFrame(rows, TURNS))
    row = segments.select(chat_format.formatted_text(F.col("segments")).alias("text"), F.expr("filter(segments, s -> s.learned).text").alias("learned")).first()
    assert row.text == "<|im_start|>user<|im_sep|>a<|im_sep|>b<\\|im_end|><|im_end|><|im_start|>assistant<|im_sep|>c<|im_sep|>[\\INST]<|im_end|>"
    assert row.learned == ["c", "[\\INST]"]


def test_no_control_string_is_left_and_every_text_comes_back(spark):
    pieces = st.sampled_from([*chat_format.CONTROLS, *"<[\\|s>/", "INST]", "im_end|>", "é"])
    texts = []

    @settings(max_examples=400, database=None, derandomize=True)
    @given(st.lists(pieces, max_size=8))
    def gather(parts):
        texts.append(("".join(parts),))

    gather()
    rows = spark.createDataFrame(texts, "text string").withColumn("escaped", chat_format.escape(F.col("text"))).withColumn("back", chat_format.unescape(F.col("escaped"))).collect()
    assert all(r.text == r.back for r in rows)
    assert not any(control in r.escaped for r in rows for control in chat_format.CONTROLS)


def test_no_conversations(spark):
    assert chat_format.format_digests(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_whole_tables(spark, data_root, name):
    turns = spark.read.parquet(f"{data_root}/{name}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_format.format_digests(turns).collect()}
    assert found == expected(rows)
