"""Boosted-tree delinquency scoring from a node table.

A model version is a set of trees in a node table
``(tree, node, feature, threshold, yes, no, leaf, gain)``.  Scoring starts at
node 0 of every tree; a split sends a row to ``yes`` when the float32 feature
value is strictly less than the float32 threshold, otherwise to ``no``; a node
with a null feature is a leaf.  The margin is the sum of the reached leaves and
the probability is ``1 / (1 + exp(-margin))``.

The node table is a model artifact, so it is collected once and becomes a few
literal arrays, one entry per node.  Spark's own array functions walk them, so
scoring is a projection without join, shuffle or Python worker, and a model's
size or depth changes neither the plan nor its length in operators.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.88


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    yes: int | None
    no: int | None
    leaf: float | None


@dataclass
class TreeModel:
    """One model version's trees, keyed by tree then node id."""

    version: str
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature})


@dataclass
class Walk:
    """All nodes of a model in one numbering, parents before children.

    Node 0 stands for missing children and is worth 0.  A leaf leads to itself.
    A split that cannot be evaluated, because its feature is unknown or it has
    no threshold, leads to its ``no`` child, as a query over the table would.
    """

    feature: list[int] = field(default_factory=lambda: [0])
    threshold: list[float] = field(default_factory=lambda: [-np.inf])
    yes: list[int] = field(default_factory=lambda: [0])
    no: list[int] = field(default_factory=lambda: [0])
    leaf: list[float] = field(default_factory=lambda: [0.0])
    roots: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)


def load_tree_model(model_trees: DataFrame, version: str) -> TreeModel:
    """Collect one version's node table (repeated rows collapse) into a ``TreeModel``.

    A node that two splits lead to, as in a cycle, is an error.
    """
    rows = (model_trees.filter(F.col("model_version") == version)
            .select("tree", "node", "feature", "threshold", "yes", "no", "leaf")
            .dropDuplicates(["tree", "node"]).collect())
    if not rows:
        raise ValueError(f"model version {version!r} has no trees")
    model = TreeModel(version)
    for r in rows:
        model.trees.setdefault(int(r["tree"]), {})[int(r["node"])] = Node(
            r["feature"], r["threshold"], r["yes"], r["no"], r["leaf"])
    walk_of(model, [])
    return model


def walk_of(model: TreeModel, names: list[str]) -> Walk:
    """Number the nodes that can be reached from each tree's root, level by level."""
    index, walk = {n: i for i, n in enumerate(names)}, Walk()
    for tree in sorted(model.trees):
        nodes, place = model.trees[tree], {}
        level, depth = [0] if 0 in nodes else [], 0
        if level:
            walk.roots.append(len(walk.leaf))
        reached: list[int] = []
        while level:
            for node in level:
                if node in place:
                    raise ValueError(f"model version {model.version!r}: more than one path leads to node {node} of tree {tree}")
                place[node] = len(walk.leaf) + len(place)
            reached += level
            level = [c for n in level if nodes[n].feature is not None for c in (nodes[n].yes, nodes[n].no) if c in nodes]
            depth += bool(level)
        for node in reached:
            n, here = nodes[node], place[node]
            known = n.feature in index and n.threshold is not None
            walk.feature.append(index[n.feature] if known else 0)
            walk.threshold.append(float(np.float32(n.threshold)) if known else -np.inf)
            walk.yes.append(here if n.feature is None else place.get(n.yes, 0))
            walk.no.append(here if n.feature is None else place.get(n.no, 0))
            walk.leaf.append(float(n.leaf or 0.0) if n.feature is None else 0.0)
        if reached:
            walk.depths.append(depth)
    return walk


def literal_array(values: Iterable, kind: str) -> str:
    """SQL text of an array that Spark parses once, when it optimises the plan."""
    text = ",".join(map(str, values))
    return f"CAST(split('{text}', ',') AS ARRAY<{kind}>)" if text else f"CAST(array() AS ARRAY<{kind}>)"


def reached_leaves_sql(walk: Walk, features: str) -> str:
    """SQL text of the node, as numbered in ``walk``, at which a row ends in each tree.

    ``features`` is the text of its float32 features as an array.  It becomes a
    lambda's variable, so that it is computed once for each row and not at every step.
    """
    feature, yes, no = (literal_array(x, "INT") for x in (walk.feature, walk.yes, walk.no))
    step = f"CASE WHEN x[{feature}[n]] < {literal_array(walk.threshold, 'FLOAT')}[n] THEN {yes}[n] ELSE {no}[n] END"
    trees = f"arrays_zip({literal_array(walk.roots, 'INT')}, {literal_array(walk.depths, 'INT')})"
    return (f"element_at(transform(array({features}), x -> transform({trees}, "
            f"t -> aggregate(sequence(1, t['1']), t['0'], (n, i) -> {step}))), 1)")


def margin_sql(walk: Walk, features: str) -> str:
    """SQL text of the sum of the leaves that a row reaches."""
    return f"aggregate({reached_leaves_sql(walk, features)}, 0.0D, (s, n) -> s + {literal_array(walk.leaf, 'DOUBLE')}[n])"


def probability(margin: str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(margin)))


def score_features(df: DataFrame, model: TreeModel, names: list[str], features_col: str = "features") -> DataFrame:
    """Add ``margin`` and ``probability`` to a frame holding ``features array<float>``."""
    margin = F.expr(margin_sql(walk_of(model, names), f"`{features_col}`"))
    return df.withColumn("margin", margin).withColumn("probability", probability("margin"))


def label_expression(probability: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the unrounded probability is strictly above the threshold, else 0."""
    return F.when(probability > F.lit(threshold), 1).otherwise(0)
