import numpy as np
from pyspark.sql import functions as F

from loglens.llm import quality
from loglens.sources.tables import read_table


def test_interactions_are_learned():
    draw = np.random.default_rng(2)
    data = draw.random((4000, 3))
    label = ((data[:, 0] > .5) ^ (data[:, 1] > .5)).astype(float)
    model = quality.AdditiveModel().fit(data[:3000], label[:3000])
    assert (0, 1) in model.pair_tables
    assert ((model.score(data[3000:]) > .5) == label[3000:]).mean() > .9


def test_scores_are_sums_of_table_entries():
    draw = np.random.default_rng(3)
    data = draw.random((500, 3))
    model = quality.AdditiveModel().fit(data, (data[:, 0] + data[:, 2] ** 2 > .8).astype(float))
    for row, score in zip(data[:20], model.score(data[:20])):
        bins = [int((edges <= value).sum()) for edges, value in zip(model.edges, row)]
        total = model.base + sum(model.tables[i][b] for i, b in enumerate(bins))
        coarse = [b * model.pair_bins // model.bins for b in bins]
        total += sum(table[coarse[i], coarse[j]] for (i, j), table in model.pair_tables.items())
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_held_out_documents(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    held_out = F.col("doc_id") % 4 == 1
    model = quality.train(docs, labels.where(~held_out), "quality")
    rows = (docs.join(labels.where(held_out), "doc_id")
            .select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect())
    assert len(rows) > 80
    assert np.mean([(r.score >= .7) == (r.quality == 1) for r in rows]) > .95


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "doc_id long, good int")
    unlearned = quality.train(odd_docs, nothing, "good")
    assert {r[0] for r in odd_docs.select(quality.quality_score(F.col("text"), unlearned)).collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (99, 0), (8, 0)], "doc_id long, good int")
    scores = [r[0] for r in odd_docs.select(quality.quality_score(F.col("text"), quality.train(odd_docs, labels, "good"))).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert no_docs.select(quality.quality_score(F.col("text"), quality.train(no_docs, labels, "good"))).count() == 0
