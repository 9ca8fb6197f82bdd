import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0 and the other columns are filled in."""

    def build(texts, source=lambda i: f"src{i % 3}", lang=lambda i: "en"):
        rows = [(i, text, lang(i), source(i), len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: missing, empty, blank, very short, very long, repeated and in several scripts."""
    long_text = " ".join(f"word{i % 977} and{i % 13}" for i in range(30_000))
    return [None, "", "   \n\t ", "one", "One two", "日本語 の テキスト é ½", "a" * 5000, long_text, "same line here\n" * 40, "same line here\n" * 40, "#$%& <|endoftext|> \0 \x1f   x"]


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """The documents of the smallest table set."""
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def clash(docs, *names):
    """The table with more columns, named as the operators' own."""
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit(f"own {name}") for name in names})
