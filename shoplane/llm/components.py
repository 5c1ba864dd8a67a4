"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.storage import saved


def _clean(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller id, each once, without loops."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _star(edges: DataFrame, towards: DataFrame) -> DataFrame:
    """Link the far end of every edge of ``towards`` to the least id next to its near end."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return towards.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node with an edge; a component is named by its least id.

    ``edges`` has integer columns ``a`` and ``b``.  Large-star and small-star
    steps alternate: the first links a node's larger neighbours to its least
    one, the second its smaller neighbours and itself, until every component
    is a star around its least id.  No node's neighbours are gathered in a task.
    """
    edges, before = saved(_clean(edges), "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        large = saved(_clean(_star(both, both.where("b > a"))), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        edges = saved(_clean(_star(large, large).union(least)), "small-star")
