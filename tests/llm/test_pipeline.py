import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("lang", "lang")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        sizes.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[4] == sizes[5] > 0
    assert docs.where("not round_trip").isEmpty()


def test_odd_rows_and_empty_tables(spark, documents, odd_texts, data_root):
    for docs in (documents([*odd_texts, *(" ".join(f"w{i + k}" for i in range(80)) for k in range(5))]), documents(["x"]).where("false")):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
        assert docs.columns[0] == "doc_id"


def test_one_row_stays_of_repeated_rows(spark, data_root):
    text = " ".join(f"word{i} of a text that is long enough" for i in range(40))
    other = " ".join(f"another{i} text with words of its own" for i in range(40))
    rows = [(1, text, "en", "a", len(text))] * 3 + [(2, other, "en", "b", len(other))] * 2 + [(3, other, "en", None, len(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, data_root)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == sorted({rows[0], rows[3]})
