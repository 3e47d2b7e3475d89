"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from lendwright.llm.bloom import Store
from lendwright.llm.joins import with_group_totals


def connected_components(pairs: DataFrame, materialize: Store) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each non-root node. The root is a component's smallest id.

    ``pairs`` is an edge list with two id columns. The number of iterations is logarithmic in component size, the
    edge count never grows, and no step collects all of a node's neighbours in one task.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("neighbour")
    )
    edges = materialize(edges.filter("node > neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("doc_id", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], "neighbour", smallest=F.min("neighbour")
    )
    return (
        with_min.filter("neighbour > node")
        .select("neighbour", least("node", "smallest"))
        .toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    with_min = with_group_totals(
        edges, ["node"], "neighbour", smallest=F.min("neighbour")
    )
    return with_min.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )
