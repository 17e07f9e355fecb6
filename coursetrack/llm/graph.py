"""Connected components, distributed over a table of links and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetrack.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, component.

    ``links`` has the columns a and b (long), in any order and repeated or not.  Nodes
    without a link to another one are left out.

    In each round every node moves to the smallest neighbour of its smallest neighbour,
    and the links move with their ends.  Links inside a component shrink to nothing, long
    chains by a constant factor a round.
    """
    links = written(links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").where("a < b").distinct(), "links")
    components = None
    nodes = 2 * links.count()
    while left := links.count():
        ends = links.union(links.select("b", "a"))
        nearest = written(ends.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a AS node", "least(a, b) AS near"), "nearest", 2 * left)
        second = nearest.selectExpr("node AS near", "near AS target")
        moves = written(nearest.join(second, "near").select("node", "target"), "moves", 2 * left)
        if components is None:
            components = moves.selectExpr("node", "target AS component")
        else:
            moved = components.join(moves.selectExpr("node AS component", "target"), "component", "left")
            components = written(moved.selectExpr("node", "coalesce(target, component) AS component"), "components", nodes)
        first, other = moves.selectExpr("node AS a", "target AS x"), moves.selectExpr("node AS b", "target AS y")
        moved = links.join(first, "a").join(other, "b").selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        links = written(moved.where("a < b").distinct(), "links", left)
    return components or links.selectExpr("a AS node", "b AS component")


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest one reached by the links (a, b)."""
    root = np.arange(size)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    return root
