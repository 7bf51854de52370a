"""Trained trees exported to the node table score like the Spark model."""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlens.operators.features import encode_categories
from creditlens.sources.encodings import encoding_lookup
from creditlens.operators import scoring
from creditlens.plans.models import export_trees, train_risk_model
from creditlens.plans.risk import latest_customer_risk, risk_scoring_job, score_risk
from creditlens.sources.tables import SCHEMAS


def test_exported_trees_reproduce_spark_probabilities(spark):
    rows = [(float(i % 17), float((i * 7) % 11) / 3.0, float(i % 3 == 0 or i % 17 > 12)) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    df = df.select(F.col("a").cast("float").cast("double").alias("a"),
                   F.col("b").cast("float").cast("double").alias("b"), "label")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(data)
    nodes = spark.createDataFrame(export_trees(model, ["a", "b"], "t"), SCHEMAS["model_trees"])
    tree_model = scoring.load_tree_model(nodes, "t")
    spark_p = model.transform(data).select(vector_to_array("probability")[1].alias("p")).collect()
    arr = data.withColumn("features32", F.array(F.col("a").cast("float"), F.col("b").cast("float")))
    ours = scoring.score_features(arr, tree_model, ["a", "b"], "features32").collect()
    for s, o in zip(spark_p, ours):
        assert math.isclose(s.p, o.probability, rel_tol=1e-9, abs_tol=1e-12)


def test_large_dictionary(spark):
    codes = spark.range(20_000).selectExpr("'region' feature", "concat('label ', id) label", "cast(id as int) code")
    lookup = encoding_lookup(codes)
    seen = spark.createDataFrame([("label 19999",), ("label 20000",), (None,)], "region string")
    assert [r.region_code for r in encode_categories(seen, lookup).collect()] == [19999, -1, -1]


def test_score_with_trained_models(spark, sf0001, scratch):
    out = scratch
    first, second = (train_risk_model(spark, sf0001, out_dir=out, max_iter=n).first().model_version for n in (2, 3))
    assert first != second
    one, two = ({(r.customer_id, r.quarter_order): r.probability for r in score_risk(spark, sf0001, v, model_dir=out).collect()}
                for v in (first, second))
    assert one.keys() == two.keys() and one != two
    records = risk_scoring_job(spark, sf0001, second, out_dir=f"{out}/scores", model_dir=out).collect()
    assert {r.model_version for r in records} == {second}
    assert all(abs(float(r.delinquency_probability) - two[r.customer_id, r.quarter_order]) < 0.01 for r in records)
