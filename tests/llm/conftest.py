import os

import pytest

from editpulse.llm.workers import ship_package

SCHEMA = "doc_id long, text string, source string, score string, _n string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names might clash."""
    ship_package(spark)

    def make(pairs, source="a"):
        return spark.createDataFrame([(i, text, source, "x", "y") for i, text in pairs], SCHEMA)
    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Null, empty, blank, one-word, repeated and very long texts, and characters beyond ASCII.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (5, "é 😀 ß\n\nit's we'll"), (6, "so long " * 20000),
       (None, "no id here"), (7, "a b c")]
