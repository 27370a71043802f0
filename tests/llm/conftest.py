import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, langs=None, sources=None, first_id=0):
        rows = [(i + first_id, text, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}",
                 len(text) if text is not None else None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls in every column, empty and white texts, and repeated rows and ids."""
    words = random.Random(4)
    long = " ".join(words.choice(["alpha", "beta", "gamma", "delta", "été"]) + str(words.randrange(900)) for _ in range(9000))
    rows = [(1, "one line", "en", "a", 8), (1, "one line", "en", "a", 8), (1, "another text", "en", "a", 12),
            (None, "no id", "en", "b", 5), (None, "no id", "en", "b", 5), (2, None, "en", "a", None), (3, "", "fr", None, 0),
            (4, " \n\t ", None, None, 4), (5, "1234 -- !!", "fr", "b", 10), (6, long, None, "a", len(long)),
            (7, long, "fr", None, len(long)), (8, "a\nb\nc\na\nb\nc", None, "b", 11), (9, "x" * 3000, "en", "c", 3000),
            (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
