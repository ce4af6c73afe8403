"""Distributed connected components over an edge list, without collecting any component into a single task.

Large-star and small-star passes alternate, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each pass is an aggregation and a salted join, which handles skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, posexplode

from aftercare.operators.joins import with_group_aggregates
from aftercare.sources.storage import materialise


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the ``left``-``right`` pairs to ``root``, its component's smallest node."""
    edges = pairs.filter("left != right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    endpoints = edges.withColumn("id", explode(array("node", "root")))
    with_min_root = with_group_aggregates(
        endpoints, ["id"], "node", lowest=F.min("root")
    )
    return with_min_root.filter("id = root").selectExpr("node", "lowest AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    with_min_root = with_group_aggregates(edges, ["node"], "root", lowest=F.min("root"))
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end_no", "id"))
    return (
        endpoints.groupBy("id")
        .agg(expr("min(end_no) = 0 AND count(*) > 1").alias("loose"))
        .filter("loose")
        .count()
        == 0
    )
