"""Document fingerprints by I-Match over randomised lexicons, in Spark expressions only.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: neither the words of every text nor those of a single one. Random subsets of
the lexicon, some small and some large, each give one hash of the sorted distinct
terms that a text has in them. An edit changes only the hashes of subsets that hold
a changed term, so the share of equal hashes tells how alike two texts are.

The lexicon is a table of bits, one for each slot that terms are hashed to. It is
equally small for every corpus, so each row looks its terms up by itself and no
term is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.corpus import written

#: The band: terms in more than one of so many documents, and in fewer than one of so many.
RAREST, COMMONEST = 2000, 8
#: A hash deals the lexicon's terms at random into so many parts, once for each number. Of each dealing
#: the first twelve parts are the subsets, with one 16-bit hash each.
DEALINGS = (16, 64, 128, 256)
SUBSETS_EACH = 12
#: Terms that share a slot are in the lexicon together. A text's rare terms are few, so that even in
#: the largest corpus all those of one slot together are rarer than the band.
SLOTS = 1 << 20
_SEPARATOR = r"[^\p{L}\p{N}]+"


def term_codes(text: Column) -> Column:
    """Sorted distinct hashes of the lower-case words of a text."""
    words = F.filter(F.split(F.lower(text), _SEPARATOR), lambda word: word != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def _slot(code: Column) -> Column:
    return code.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def lexicon(docs: DataFrame, n_docs: int) -> DataFrame:
    """One row with the array `lexicon`: 64 slots a number, a bit set where the slot's terms lie in the band."""
    slots = F.array_distinct(F.transform(term_codes(F.col("text")), _slot))
    found = docs.select(F.explode(slots).alias("slot")).groupBy("slot").count()
    band = found.where((F.col("count") * RAREST >= n_docs) & (F.col("count") * COMMONEST <= max(n_docs, COMMONEST)))
    held = band.groupBy(F.expr("slot div 64").alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits"))
    places = docs.sparkSession.range(SLOTS // 64).join(held, F.col("id") == F.col("place"), "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return written(places.agg(F.transform(ordered, lambda x: x["bits"]).alias("lexicon")), "lexicon")


def subset_of(code: Column, number: int, parts: int) -> Column:
    """The part that a term's hash falls into in one of the dealings, told by bits that don't choose its slot."""
    return F.shiftrightunsigned(code, 20 + 10 * number).bitwiseAND(F.lit(parts - 1))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: Column) -> Column:
    """One hash per subset of the lexicon `words`, 0 where the text has no term of the subset.

    A text without terms of the lexicon is taken by all its terms. One whose terms are in no
    subset gets hashes of all of them, and one without any term, null or empty, of its wording.
    """
    short = lambda *values: (1 + F.pmod(F.xxhash64(*values), F.lit(65535))).cast("int")
    in_lexicon = lambda code: F.getbit(F.get(words, F.shiftright(_slot(code), 6)), _slot(code).bitwiseAND(F.lit(63))) == 1

    def subset_hashes(codes: Column) -> Column:
        def dealt(number: int, parts: int) -> Column:
            part = lambda code: subset_of(code, number, parts)
            subset_hash = lambda inside: F.when(F.size(inside) > 0, short(inside)).otherwise(F.lit(0))
            each = F.sequence(F.lit(0), F.lit(SUBSETS_EACH - 1))
            return _with(F.filter(codes, lambda code: part(code) < SUBSETS_EACH), lambda held: F.transform(each, lambda n: _with(F.filter(held, lambda code: part(code) == n), subset_hash)))

        return F.concat(*(dealt(number, parts) for number, parts in enumerate(DEALINGS)))

    def hashes(codes: Column) -> Column:
        chosen = _with(F.filter(codes, in_lexicon), lambda known: F.when(F.size(known) > 0, known).otherwise(codes))
        whole = F.when(F.size(codes) > 0, F.xxhash64(codes)).otherwise(F.xxhash64(F.coalesce(text, F.lit(""))))
        of_all = F.transform(F.sequence(F.lit(1), F.lit(len(DEALINGS) * SUBSETS_EACH)), lambda n: short(whole, n))
        return _with(_with(chosen, subset_hashes), lambda found: F.when(F.array_max(found) > 0, found).otherwise(of_all))

    return _with(term_codes(F.coalesce(text, F.lit(""))), hashes)


def fingerprint_texts(texts: DataFrame, words: DataFrame, text: str = "text", hashes: str = "hashes") -> DataFrame:
    """Every row with the fingerprint of its column `text` in the column `hashes`, which replaces one of that name.

    Equal texts get equal fingerprints, whatever their ids, repeated and null ones too. `words` is a `lexicon`.
    """
    return texts.withColumn("_lexicon", words.scalar()).withColumn(hashes, fingerprint(F.col(text), F.col("_lexicon"))).drop("_lexicon")


def likeness(a: Column, b: Column) -> Column:
    """Equal hashes as a share of the subsets in which either text has a term: 1 for equal texts."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != 0)))
    either = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    return F.when(either > 0, equal / either).otherwise(F.lit(1.0))


def as_text(hashes: Column) -> Column:
    """The hashes as one string of four hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 4, "0")), ""))
