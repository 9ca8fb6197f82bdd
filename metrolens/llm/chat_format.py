"""Formatting conversations as training texts with a loss mask, in Spark expressions only.

Every conversation becomes one text. Adjacent turns of one role share a block:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|><|im_start|>assistant<|im_sep|>reply<|im_end|>

Texts cannot break out of their place: a string in them that a tokenizer would read as a
control token gets a backslash after its first character, and one that looks escaped
already gets one more, so that unescaping restores every text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that no text may hold as they are: this template's marks, and control tokens of common tokenizers.
CONTROLS = (START, SEPARATOR, END, "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Roles whose texts are learned.
LEARNED = ("assistant",)


def _control_pattern(escaped: bool) -> str:
    """Matches what stands before the rest of a control string: its first character and the backslashes after it."""
    firsts = "".join(sorted({re.escape(control[0]) for control in CONTROLS}))
    rests = "|".join(sorted(re.escape(control[1:]) for control in CONTROLS))
    return rf"([{firsts}]){'\\\\' if escaped else ''}(\\*)(?={rests})"


def escape(text: Column) -> Column:
    """The text without control strings; `unescape` restores it."""
    return F.regexp_replace(text, _control_pattern(escaped=False), r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_pattern(escaped=True), "$1$2")


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """One row per conversation: conv_id and `segments`, an array of (text, learned) whose texts make up the formatted text in order.

    Learned segments are the loss mask: each holds the text of one turn of a learned role
    and nothing else. Turns come by number, null first, and within one number by role and
    text. A null role or text counts as an empty one, repeated rows are turns of their own,
    and rows without a conv_id belong to no conversation and are left out. Other columns are
    ignored; an empty table gives an empty one. A conversation has to fit in one row.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), text("role"), text("text")).alias("said"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    previous = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    paired = gathered.select("conv_id", F.arrays_zip(F.col("turns"), F.slice(previous, 1, F.size("turns")).alias("previous")).alias("turns"))

    def turn_segments(pair: Column) -> Column:
        """A turn's text after its marks: a new block, or a separator only where the role stays."""
        role = pair["turns"]["role"]
        opening = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
        marks = F.when(pair["previous"].isNull(), opening).when(pair["previous"] == role, F.lit(SEPARATOR)).otherwise(F.concat(F.lit(END), opening))
        return F.array(_segment(marks, F.lit(False)), _segment(escape(pair["turns"]["text"]), role.isin(*learned)))

    closing = F.array(_segment(F.lit(END), F.lit(False)))
    return paired.select("conv_id", F.concat(F.flatten(F.transform("turns", turn_segments)), closing).alias("segments"))


def _segment(text: Column, is_learned: Column) -> Column:
    return F.struct(text.alias("text"), is_learned.alias("learned"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    quoted = lambda mark: re.escape(mark)
    blocks = F.split(F.regexp_replace(formatted, quoted(END) + "$", ""), quoted(END))
    parts = F.transform(blocks, lambda block: F.split(F.substring(block, len(START) + 1, 2**31 - 1), quoted(SEPARATOR)))
    said = lambda part: F.transform(F.slice(part, 2, F.size(part)), lambda text: F.struct(unescape(part[0]).alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(parts, said))


def format_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: sizes and hashes of the turns, of the learned texts and of the whole.

    `turns_sha256` covers each turn's role and text, both followed by a line feed.
    """
    whole = format_conversations(turns).select("conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    read = whole.select("conv_id", "formatted", "learned", parse_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
