import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import quality
from tallyline.llm.tables import id_remainder


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.fit_trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_odd_rows_keep_columns_and_get_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (6, 0), (3, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(odd_docs, labels, F.lit(True))
    scored = quality.score_documents(odd_docs, model, [F.col("doc_id")]).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.good_documents(odd_docs, model, 0.0).schema == odd_docs.schema
    untrained = quality.fit_quality_model(no_docs, labels, id_remainder("doc_id", 5) != 0)
    assert quality.score_documents(no_docs, untrained, [F.col("doc_id")]).count() == 0
