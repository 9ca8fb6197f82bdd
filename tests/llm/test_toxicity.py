import numpy as np

from metrolens.llm import toxicity
from tests.llm.conftest import clash


def ranking_quality(labels, scores):
    """Chance that a toxic text scores above a harmless one."""
    toxic, harmless = scores[labels == 1], scores[labels == 0]
    return np.mean([(toxic > s).mean() + (toxic == s).mean() / 2 for s in harmless])


def test_held_out_documents_are_ranked(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out and toxic is not null").toPandas()
    assert ranking_quality(found["toxic"].to_numpy(), found["score"].to_numpy()) > 0.95


def test_a_pair_counts_where_neither_term_does():
    """Texts made up for the test: only "bad" together with "group" is toxic."""
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.permutation(["bad"] * (i % 2) + ["group"] * (i // 2 % 2) + [f"w{k}" for k in draw.integers(0, 40, 6)])).encode() for i in range(4000)]
    labels = np.array([float(i % 4 == 3) for i in range(4000)])
    terms, counts = toxicity.term_buckets(texts)
    model = toxicity.train(terms, counts, labels)
    single = model.scores(*toxicity.term_buckets([text + b" w1 w2 w3 w4 w5 w6" for text in (b"bad", b"group", b"bad group")]))
    assert single[2] > 0.8 and max(single[:2]) < 0.3


def test_odd_texts_and_missing_labels(spark, documents, odd_texts):
    docs = clash(documents(odd_texts), "toxic", "terms", "score")
    labels = spark.createDataFrame([(0, 1), (3, 0), (7, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        rows = toxicity.score_texts(docs, toxicity.train_on(docs, known)).collect()
        assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_texts(docs.where("false"), toxicity.train_on(docs, labels)).collect() == []
