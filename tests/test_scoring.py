"""Tree scoring against a brute-force walk of the same node table."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import scoring
from creditlens.operators.contributions import contributions
from creditlens.operators.risk import label_risk
from creditlens.plans import risk
from creditlens.sources.tables import SCHEMAS

# A small two-tree model on two features, made up for the test.
NODES = [
    ("m", 0, 0, "a", 10.0, 1, 2, None, 5.0),
    ("m", 0, 1, None, None, None, None, 0.5, None),
    ("m", 0, 2, "b", 2.5, 3, 4, None, 3.0),
    ("m", 0, 3, None, None, None, None, -1.0, None),
    ("m", 0, 4, None, None, None, None, 1.25, None),
    ("m", 1, 0, "b", 0.1, 1, 2, None, 7.0),
    ("m", 1, 1, None, None, None, None, 0.25, None),
    ("m", 1, 2, None, None, None, None, -0.75, None),
]


def brute_margin(a: float, b: float) -> float:
    fa, fb = np.float32(a), np.float32(b)
    t0 = 0.5 if fa < np.float32(10.0) else (-1.0 if fb < np.float32(2.5) else 1.25)
    t1 = 0.25 if fb < np.float32(0.1) else -0.75
    return t0 + t1


def test_matches_brute_force(spark):
    trees = spark.createDataFrame(NODES, SCHEMAS["model_trees"])
    model = scoring.load_tree_model(trees, "m")
    rng = random.Random(3)
    rows = [(float(rng.choice([9.99, 10.0, 10.01, rng.uniform(0, 20)])),
             float(rng.choice([0.1, 2.5, 2.4999, rng.uniform(0, 5)]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double").withColumn(
        "features", F.array(F.col("a").cast("float"), F.col("b").cast("float")))
    for e in scoring.score_features(df, model, ["a", "b"]).collect():
        want = brute_margin(e.a, e.b)
        assert e.margin == want
        assert math.isclose(e.probability, 1 / (1 + math.exp(-want)), rel_tol=1e-15)


def test_label_uses_unrounded_probability(spark):
    df = spark.createDataFrame([(0.88,), (0.88004,), (0.5,)], "probability double")
    rows = label_risk(df, "v").collect()
    assert [r.delinquency_probability for r in rows] == [0.88, 0.88, 0.5]
    assert [r.delinquency_label for r in rows] == [0, 1, 0]
    assert {r.model_version for r in rows} == {"v"} and {r.threshold for r in rows} == {0.88}


def test_malformed_trees_score_like_a_table_walk(spark):
    # Made-up broken model: a split without a 'no' child, a leaf without a value,
    # a split on a feature that is not prepared, and a tree without a root.
    nodes = [("m", 0, 0, "a", 10.0, 1, None, None, 1.0),
             ("m", 0, 1, None, None, None, None, None, None),
             ("m", 1, 0, "zzz", 1.0, 1, 2, None, 1.0),
             ("m", 1, 1, None, None, None, None, 5.0, None),
             ("m", 1, 2, None, None, None, None, 0.5, None),
             ("m", 2, 3, None, None, None, None, 9.0, None)]
    model = scoring.load_tree_model(spark.createDataFrame(nodes, SCHEMAS["model_trees"]), "m")
    df = spark.createDataFrame([(1.0,), (20.0,)], "a double").withColumn(
        "features", F.array(F.col("a").cast("float")))
    assert [r.margin for r in scoring.score_features(df, model, ["a"]).collect()] == [0.5, 0.5]


def chain(tree: int, depth: int) -> list[tuple]:
    """A tree that splits off one leaf at each level, made up for the test."""
    nodes = []
    for k in range(depth):
        nodes += [("m", tree, 2 * k, "a" if k % 2 else "b", float(k), 2 * k + 1, 2 * k + 2, None, 1.0),
                  ("m", tree, 2 * k + 1, None, None, None, None, 0.5 * k, None)]
    return [*nodes, ("m", tree, 2 * depth, None, None, None, None, -1.0, None)]


def test_large_and_deep_models_use_the_same_plan(spark):
    nodes = [n for tree in range(9) for n in chain(tree, 300)]
    model = scoring.load_tree_model(spark.createDataFrame(nodes, SCHEMAS["model_trees"]), "m")
    assert len(nodes) > 5_000
    df = spark.createDataFrame([(float(x), 300.0 - x) for x in range(0, 700, 23)], "a double, b double").withColumn(
        "features", F.array(F.col("a").cast("float"), F.col("b").cast("float")))
    scored = scoring.score_features(df, model, ["a", "b"])
    for r in scored.collect():
        leaf = next((0.5 * k for k in range(300) if (r.a if k % 2 else r.b) < k), -1.0)
        assert r.margin == 9 * leaf
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()


def test_cycles_are_refused(spark):
    nodes = [("m", 0, 0, "a", 1.0, 1, 2, None, 1.0), ("m", 0, 1, "a", 1.0, 0, 2, None, 1.0), ("m", 0, 2, None, None, None, None, 1.0, None)]
    with pytest.raises(ValueError, match="more than one path"):
        scoring.load_tree_model(spark.createDataFrame(nodes, SCHEMAS["model_trees"]), "m")


def test_contributions_add_up_to_the_margin(spark):
    """Against a walk in Python that credits every split of every path."""
    model = scoring.load_tree_model(spark.createDataFrame([*NODES, *chain(2, 40)], SCHEMAS["model_trees"]), "m")
    rng = random.Random(5)
    rows = [(i, float(rng.randrange(45)), float(rng.randrange(45))) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    walk = scoring.walk_of(model, ["a", "b"])
    reached = df.select("id", F.expr(scoring.reached_leaves_sql(walk, "array(cast(a as float), cast(b as float))")).alias("leaves"))
    got = {(r.id, r.feature): r for r in contributions(reached, walk, ["a", "b"], ["id"]).collect()}

    paths, passed = {}, {}
    for i, a, b in rows:
        for t, nodes in model.trees.items():
            path = [0]
            while nodes[path[-1]].feature:
                n = nodes[path[-1]]
                path.append(n.yes if np.float32(a if n.feature == "a" else b) < np.float32(n.threshold) else n.no)
            paths[i, t] = path
            for node in path:
                passed.setdefault((t, node), []).append(nodes[path[-1]].leaf)
    mean = {k: sum(v) / len(v) for k, v in passed.items()}
    for i, *_ in rows:
        want, margin = {}, 0.0
        for t, nodes in model.trees.items():
            path = paths[i, t]
            margin += nodes[path[-1]].leaf
            for one, two in zip(path, path[1:]):
                want[nodes[one].feature] = want.get(nodes[one].feature, 0.0) + mean[t, two] - mean[t, one]
        mine = {f: r for (k, f), r in got.items() if k == i}
        assert mine.keys() == want.keys() and all(math.isclose(mine[f].contribution, want[f], abs_tol=1e-9) for f in want)
        assert math.isclose(next(iter(mine.values())).base + sum(r.contribution for r in mine.values()), margin, abs_tol=1e-9)
        order = sorted(mine, key=lambda f: (-mine[f].contribution, f))
        assert [mine[f].rank for f in order] == list(range(1, len(order) + 1))


def test_contributions_of_snapshots(spark, sf0001):
    parts = risk.prediction_contributions(spark, sf0001)
    sums = parts.groupBy("customer_id", "quarter_order").agg((F.first("base") + F.sum("contribution")).alias("total"))
    both = risk.score_risk(spark, sf0001).join(sums, ["customer_id", "quarter_order"], "left").collect()
    assert both and all(math.isclose(r.margin, r.total, abs_tol=1e-9) for r in both)
