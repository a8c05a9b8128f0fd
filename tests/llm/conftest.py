import pytest
from pyspark.sql import Row

#: Made up for the tests: nulls, empty and long texts, ties, repeated texts and columns with clashing names.
ODD_TEXTS = [None, "", " \t\n", "one", "One", "one  two", "one two", "x " * 3000, "x " * 3000, "é" * 50, "<|endoftext|> a", "12 !?"]


@pytest.fixture
def odd_documents(spark):
    rows = [Row(doc_id=i, text=t, lang=None, source=None, n_chars=None, kept=i, content="clash", bits=1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept long, content string, bits long")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
