"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The merges of a byte-level tokenizer are compiled, one gadget after another, into
a deterministic automaton whose states are tokens. An arc from token `t` to token
`u` exists when no merge would ever join the end of `t` with the start of `u`. A
word then has exactly one path through the automaton, which is its encoding. The
arcs are computed from the gadgets on first use and kept in a table. Encoding
walks that path token by token and takes time in proportion to the length of a
word, however long it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.llm.corpus import read_corpus

#: Splits a text into words before encoding; a published part of the byte-level format.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a worker gathers before it forgets those that it has not met since it last did so.
REMEMBERED_WORDS = 200_000
#: Where a blank may belong to a longer run of white space, so that texts can't be cut at blanks.
_LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
#: The commonest pieces that are one word for sure.
_ONE_WORD = re.compile(r" ?[A-Za-z]+")
NEVER = 1 << 60


def _byte_of_character() -> dict[str, int]:
    """The format writes printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton(dict):
    """Encodes words of a byte-level tokenizer file; as a mapping, gives each word's ids as packed 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.label_column: pa.LargeBinaryArray | None = None
        spec = json.loads(definition)
        model, character = spec["model"], _byte_of_character()
        self.labels: dict[int, bytes] = {i: bytes(character[c] for c in token) for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.word = regex.compile(WORD_PATTERN)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # For a token made by a merge: its left and right part and the merge's rank.
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made: dict[int, int] = {}
        self.joins: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.states: dict[bytes, int] = {self.labels[i]: i for token, i in model["vocab"].items() if len(token) == 1}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._add_gadget(rank, model["vocab"][a], model["vocab"][b], model["vocab"][a + b])
        self._link_prefixes()

    def _link_prefixes(self) -> None:
        """Tables that find the longest token a piece of text begins with, and a token's next shorter one.

        A node stands for the start of some token, and for a whole token it is the token
        itself; `step` leads from a node and a byte to the next node.
        """
        self.shorter = {token: next((self.states[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.states), -1) for text, token in self.states.items()}
        self.length = {token: len(text) for text, token in self.states.items()}
        self.most_bytes = max(self.length.values())
        self.root = max(self.labels) + 1
        self.step: dict[int, int] = {}
        for text in self.states:
            node = self.root
            for n, byte in enumerate(text, 1):
                if (following := self.step.get(node << 8 | byte)) is None:
                    following = self.step[node << 8 | byte] = self.states.get(text[:n], self.root + 1 + len(self.step))
                node = following

    def _longest(self, word: bytes, start: int) -> int:
        """The longest token that stands in the word from `start` on; -1 at its end."""
        piece = word[start : start + self.most_bytes]
        if (whole := self.states.get(piece)) is not None:
            return whole
        node = root = self.root
        token, step = -1, self.step
        for byte in piece:
            if (node := step.get(node << 8 | byte)) is None:
                break
            if node < root:
                token = node
        return token

    def _add_gadget(self, rank: int, a: int, b: int, merged: int) -> None:
        """Take the arc a-b away from this rank on, and add the state of the merged token in its place.

        A token that earlier merges always break up has no state: no word leads to it.
        """
        reachable = self.labels[a] in self.states and self.labels[b] in self.states and self._may_follow(a, b)
        self.joins[a, b] = rank
        if reachable and merged not in self.made:
            self.left[merged], self.right[merged], self.made[merged] = a, b, rank
            self.states[self.labels[merged]] = merged

    def _may_follow(self, t: int, u: int) -> bool:
        """Whether no merge joins the end of t with the start of u while both its parts still stand alone.

        The parts at the border grow by merges; walking back from the latest merge
        gives each pair of parts that stood side by side. Of equal merges in a row
        the leftmost goes first, so one inside t is earlier than one at the border,
        and that is earlier than one inside u.
        """
        until_t = until_u = NEVER
        while True:
            rank = self.joins.get((t, u), NEVER)
            if rank < until_t and rank <= until_u and rank < NEVER:
                return False
            made_t, made_u = self.made.get(t, -1), self.made.get(u, -1)
            if made_t < 0 and made_u < 0:
                return True
            if made_t > made_u or made_t == made_u:
                t, until_t = self.right[t], made_t
            else:
                u, until_u = self.left[u], made_u

    def encode_word(self, word: bytes) -> list[int]:
        """The ids on the word's only path, walked with the longest token first.

        All paths to one place in the word are the same. A place from which no arc leads
        on is therefore closed for good, and the walk goes back by one token.
        """
        if (whole := self.states.get(word)) is not None:
            return [whole]
        ids, at, closed, arcs, lengths = [], 0, set(), self.arcs, self.length
        token = self._longest(word, 0)
        while at < len(word):
            while token >= 0:
                if (end := at + lengths[token]) not in closed:
                    if not ids:
                        break
                    arc = ids[-1] << 20 | token
                    if (allowed := arcs.get(arc)) is None:
                        allowed = arcs[arc] = self._may_follow(ids[-1], token)
                    if allowed:
                        break
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at = end
                token = self._longest(word, at)
            else:
                closed.add(at)
                token = ids.pop()
                at -= lengths[token]
        return ids

    def __missing__(self, piece: str) -> bytes:
        if (ids := self.older.pop(piece, None)) is not None:
            self[piece] = ids
            return ids
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if not _ONE_WORD.fullmatch(piece) and len(words := self.word.findall(piece)) > 1:
            ids = b"".join(map(self.__getitem__, words))
            if "\n" in piece:  # the end of one line and the start of the next hardly ever meet again
                return ids
        else:
            ids = array("i", self.encode_word(piece.encode())).tobytes()
        self[piece] = ids
        return ids

    def _encode_ordinary(self, text: str) -> bytes:
        """Cut at single blanks, where words always begin; a text with other blanks is cut word by word."""
        if not text:
            return b""
        if _LOOSE_BLANK.search(text):
            return b"".join(map(self.__getitem__, self.word.findall(text)))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.word.findall(text)))

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers; a special token's string gives its id."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_ordinary(text)
        parts = self.special_pattern.split(text)
        return b"".join(array("i", [self.special[part]]).tobytes() if i % 2 else self._encode_ordinary(part) for i, part in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of these arcs spell; bytes that are no UTF-8 give U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def decode_rows(self, rows: pa.ListArray) -> pa.StringArray:
        """The text of every row of ids, an empty one for null: all labels are laid end to end at once and cut where rows end."""
        if self.label_column is None:
            self.label_column = pa.array([self.labels.get(i) for i in range(max(self.labels) + 1)], pa.large_binary())
        spelt = self.label_column.take(rows.flatten())
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        starts = np.frombuffer(spelt.buffers()[1], np.int64, len(spelt) + 1)
        ends = starts[np.concatenate([[0], np.cumsum(lengths)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), spelt.buffers()[2]])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # some ids spell no UTF-8
            return pa.array([x.as_py().decode("utf-8", "replace") for x in texts], pa.string())


@lru_cache(maxsize=2)
def compile_automaton(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's content; kept, so that a worker compiles it once."""
    return TokenAutomaton(definition)


def load_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Send a tokenizer file, a few MB whatever the corpus, from the driver to the workers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", round_trip: str | None = None) -> DataFrame:
    """Add the column `ids` (array of int) with the token ids of every whole text.

    Null and empty texts give an empty array. Other columns stay as they are; one
    that is already called `ids` is replaced. With `round_trip`, a boolean column of that
    name tells whether the ids decode to the same text, which the same worker finds out.
    """
    definition = load_definition(docs.sparkSession, tokenizer_file)
    checked = [round_trip] if round_trip else []
    kept = docs.drop(ids, *checked)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), *(T.StructField(name, T.BooleanType()) for name in checked)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_automaton(definition.value)
        for batch in batches:
            for part in _slices(batch, text):
                texts = part.column(text).to_pylist()
                packed = [automaton.encode(x) if x else b"" for x in texts]
                same = [pa.array([automaton.decode(array("i", p)) == (x or "") for x, p in zip(texts, packed, strict=True)], pa.bool_()) for _ in checked]
                ends = pa.array([0, *_running_total(len(x) // 4 for x in packed)], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(packed))])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, values), *same], [*part.schema.names, ids, *checked])

    return kept.mapInArrow(encode, schema)


def decode_tokens(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column `text` with the text that every row's token ids spell; null ids give an empty text."""
    definition = load_definition(docs.sparkSession, tokenizer_file)
    kept = docs.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_automaton(definition.value)
        for batch in batches:
            found = automaton.decode_rows(batch.column(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, text])

    return kept.mapInArrow(decode, schema)


def _running_total(numbers: Iterator[int]) -> Iterator[int]:
    total = 0
    for n in numbers:
        total += n
        yield total


def _slices(batch: pa.RecordBatch, text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `size` bytes of text or one long text."""
    first, held = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if held and held + n > size:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n
    if first < batch.num_rows:
        yield batch.slice(first)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text.

    The tokenizer file defaults to `byte_bpe_50k.json` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_corpus(spark, data_dir).select("doc_id", "text"), tokenizer_file).drop("text")
    return decode_tokens(encoded, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
