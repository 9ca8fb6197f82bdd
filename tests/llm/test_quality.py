import numpy as np
from pyspark.sql import functions as F

from metrolens.llm import quality
from tests.llm.conftest import clash


def brute_counts(text):
    text = text or ""
    blanks = " \t\n\x0b\x0c\r"
    words, word = [], ""
    for c in text + " ":
        if c in blanks:
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(documents, odd_texts):
    texts = [t if t is None else t[:3000] for t in odd_texts] + ["a b c a b c a b", "x\n x\nx\n\n\n"]
    rows = quality.text_statistics(clash(documents(texts), "n_words")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_rules_find_a_planted_conjunction_and_keep_the_rest():
    random = np.random.default_rng(1)
    values = {name: random.random(6000) for name in quality.FEATURES}
    bad = (values["digits"] > 0.7) & (values["repeated_lines"] > 0.6)
    rules = quality.learn_rules(values, bad)
    covered = np.any([rule.covers(values) for rule in rules], axis=0)
    assert (covered == bad).mean() > 0.99


def test_labels_that_say_nothing_give_no_rule():
    random = np.random.default_rng(2)
    assert quality.learn_rules({name: random.random(3000) for name in quality.FEATURES}, random.random(3000) < 0.1) == []
    assert quality.learn_rules({name: np.empty(0) for name in quality.FEATURES}, np.empty(0, bool)) == []


def test_spark_expression_and_rule_agree(spark):
    rule = quality.Rule((("digits", False, 0.2), ("words", True, 10.0)))
    frame = spark.createDataFrame([(5, 10, 3), (5, 10, 2), (20, 10, 9), (0, 0, 0)], "n_words long, word_chars long, n_digits long")
    assert [r[0] for r in frame.select(F.coalesce(quality.rejected_by([rule]), F.lit(0))).collect()] == [1, 0, 0, 0]


def test_missing_labels_leave_the_base_conditions(spark, documents, odd_texts):
    labels = spark.createDataFrame([(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    docs = documents([*odd_texts, " ".join(f"w{i}" for i in range(60))])
    kept = {r.doc_id for r in quality.judge_documents(docs, labels).where("kept").collect()}
    assert kept == {len(odd_texts)}
    assert quality.judge_documents(docs.where("false"), labels).collect() == []
