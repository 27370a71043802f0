"""Tests of the steps that the training-data operators share."""

import pandas as pd

from loglens.llm.tables import BATCH_BYTES, stored


def test_stored_steps_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)], "size": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS text")
    found = stored(texts.mapInPandas(sizes, "n long, size long"), "sizes").collect()
    assert sum(row["n"] for row in found) == 40
    assert max(row["size"] for row in found) <= BATCH_BYTES + 1_000_000
    # The caller's session keeps its own setting.
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
