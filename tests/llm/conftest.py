import os

import pytest
from pyspark.sql import DataFrame

from tests.conftest import data_root

#: Rows made up for the tests: gaps, blanks, repeats, many scripts and one very long text.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog, and then it sleeps.\nA second line follows here."),
    (2, None),
    (3, ""),
    (4, " \n\t \n"),
    (5, "The quick brown fox jumps over the lazy dog, and then it sleeps.\nA second line follows here."),
    (5, "The quick brown fox jumps over the lazy dog, and then it sleeps.\nA second line follows here."),
    (6, "one"),
    (7, "Ünïcödé 東京都 text 🎉🎉 with blanks and 'quotes' it's"),
    (8, "many words in a row " * 4000 + "end."),
    (9, "x" * 9000),
    (None, "a row that has no id but some text of its own"),
    (None, None),
]


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Odd rows, with further columns that are named like those of the operators."""
    rows = [(i, t, None if n % 5 == 0 else f"s{n % 3}", n, "x", None) for n, (i, t) in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, fingerprint string, removed_lines string")


@pytest.fixture(scope="session")
def no_documents(odd_documents) -> DataFrame:
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark) -> DataFrame:
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
