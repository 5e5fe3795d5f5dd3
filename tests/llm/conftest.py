import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from invented import prose


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, very long and odd texts."""
    long = prose(1, 20_000)
    return [None, "", " \n\t ", "a", "a b", "a b", prose(2, 60), prose(2, 60), prose(2, 58) + " other end", long, long + " tail",
            "\x00 é Ünï 北京 \x85 x", "." * 50, "word" * 5000, prose(3, 200)]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents with ids in the order given and extra columns whose names the operators use themselves."""
    def make(texts, **columns):
        names = ["doc_id", "text", "n", "bucket", "start", "kept", *columns]
        rows = [(i, t, "x", None, 1.5, "y", *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n string, bucket string, start double, kept string"
                                     + "".join(f", {c} string" for c in columns)).select(*names)
    return make
