from metrolens.llm import language
from tests.llm.conftest import clash


def test_held_out_documents_are_recognised(spark, data_root):
    rows = language.document_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_codewords_stay_apart():
    code = language.codewords(12)
    differ = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(differ) >= 4


def test_odd_texts_and_missing_labels(documents, odd_texts):
    texts = [*odd_texts, "123 !!", "½"]
    labelled = clash(documents(texts, lang=lambda i: [None, "de", "fr"][i % 3]), "grams", "n")
    rows = {r.doc_id: r for r in language.identify(labelled, language.train_on(labelled)).collect()}
    assert len(rows) == len(texts)
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, len(texts) - 2, len(texts) - 1}
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language.train_on(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(labelled, nothing).collect()} == {"und"}
    only_one = language.train_on(labelled.where("lang = 'de'"))
    assert {r.lang_pred for r in language.identify(labelled, only_one).collect()} == {"und", "de"}
    assert language.identify(labelled.where("false"), only_one).collect() == []


def test_the_training_sample_is_narrowed_down_in_parts(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 10 = 0, 'fr', 'en') as lang")
    chosen = language.smallest_hashes(docs, 40)
    hashes = {r.doc_id: (r.lang, r.h) for r in docs.selectExpr("*", "xxhash64(doc_id) as h").collect()}
    expected = {i for lang in ("en", "fr") for i in sorted((i for i, (own, _) in hashes.items() if own == lang), key=lambda i: hashes[i][1])[:40]}
    assert {r.doc_id for r in chosen.collect()} == expected
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "[lang#" in plan and plan.count("Window [row_number()") == 2
