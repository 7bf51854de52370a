"""What each feature adds to or takes from a prediction, credited along the paths through the trees.

A node is worth the mean of the leaves that the scored rows reach below it.  On
a row's path, each split credits its feature with the change of worth from the
split to the node that it leads to.  A row's credits and the worth of all roots
therefore add up to its margin.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.scoring import Walk


def node_values(walk: Walk, arrivals: dict[int, int]) -> list[float]:
    """The worth of every node, from the number of rows that end at each leaf; 0 where no row passes."""
    rows, total = [0] * len(walk.leaf), [0.0] * len(walk.leaf)
    for node in reversed(range(len(walk.leaf))):  # children have higher numbers than their parent
        ends = arrivals.get(node, 0)
        rows[node] += ends
        total[node] += ends * walk.leaf[node]
        for child in {walk.yes[node], walk.no[node]} - {node, 0}:
            rows[node] += rows[child]
            total[node] += total[child]
    return [t / n if n else 0.0 for t, n in zip(total, rows)]


def path_credits(walk: Walk, value: list[float], names: list[str]) -> list[dict[str, float]]:
    """For every node, what the splits on the way to it credit to each feature."""
    credits: list[dict[str, float]] = [{} for _ in walk.leaf]
    for node, feature in enumerate(walk.feature):
        for child in {walk.yes[node], walk.no[node]} - {node, 0}:
            so_far = credits[node].get(names[feature], 0.0)
            credits[child] = credits[node] | {names[feature]: so_far + value[child] - value[node]}
    return credits


def contributions(reached: DataFrame, walk: Walk, names: list[str], keys: list[str], leaves: str = "leaves") -> DataFrame:
    """One row for each row of ``reached`` and feature on its paths: ``contribution``, ``base`` and ``rank``.

    ``leaves`` holds the nodes at which a row ends, one for each tree.  Rows are
    counted by leaf first, which combines before the shuffle and leaves no more
    rows than the model has nodes.  The rest is a projection of each row.
    """
    arrivals = {r.node: r["count"] for r in reached.select(F.explode(leaves).alias("node")).groupBy("node").count().collect()}
    value = node_values(walk, arrivals)
    credits = json.dumps([[{"f": f, "c": c} for f, c in node.items()] for node in path_credits(walk, value, names)])
    table = f"from_json('{credits}', 'array<array<struct<f:string,c:double>>>')"
    base = sum(value[root] for root in walk.roots)
    parts = reached.select(*keys, F.expr(f"flatten(transform(`{leaves}`, n -> {table}[n]))").alias("parts"))
    sums = F.expr("transform(array_distinct(transform(parts, p -> p.f)), f -> "
                  "struct(-aggregate(filter(parts, p -> p.f = f), 0.0D, (s, p) -> s + p.c) AS less, f AS feature))")
    return (parts.select(*keys, F.posexplode(F.array_sort(sums)).alias("place", "one"))
            .select(*keys, "one.feature", (0.0 - F.col("one.less")).alias("contribution"), F.lit(base).alias("base"),
                    (F.col("place") + 1).alias("rank")))
