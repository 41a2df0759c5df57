"""Distributed connected components for large graphs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edge list with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash until no edges remain. Each new hash removes a constant
    fraction of the nodes on average, so the iteration count is logarithmic in the graph's size,
    regardless of its diameter. Each hash is used for two iterations, which is enough to collapse
    a star of any size. Nodes with only a self-loop are omitted.
    """
    checkpointer = IterationCheckpointer("edges")
    mappings = []
    for iteration in count():
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges = checkpointer.store(
            non_loop_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break
        priority = F.xxhash64(F.lit(iteration // 2), "near")
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(F.min(F.struct(priority, "near")).near.alias("into")),
            "merges",
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            mapped_edges = edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = mapped_edges.drop(endpoint).withColumnRenamed("into", endpoint)

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.withColumnRenamed("node", "into"), "into", "left")
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels
