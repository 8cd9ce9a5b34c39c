"""Connected components of graphs of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.dedup import union_all
from holdshort.session import checkpointed, coalesce_for_rows


def connected_components(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Given undirected ``(src, dst)`` edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each distinct ``by`` value is a separate graph. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never increase the edge count and shorten long chains geometrically.
    """
    src_keys = [*by, "src"]

    def normalise_edges(df: DataFrame) -> DataFrame:
        oriented = df.select(
            *by,
            F.greatest("src", "dst").alias("src"),
            F.least("src", "dst").alias("dst")
        )
        return oriented.filter("src != dst").distinct()

    def find_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy(*src_keys).agg(F.min("dst").alias("least"))

    current = checkpointed(normalise_edges(edges))
    n_edges = current.count()
    current = coalesce_for_rows(current, n_edges)
    while True:
        parents = find_min_neighbours(current).withColumnRenamed("src", "dst")
        large_star = current.join(parents, [*by, "dst"], "left").select(
            *src_keys, F.coalesce("least", "dst").alias("dst")
        )
        large_star = checkpointed(coalesce_for_rows(large_star, n_edges))
        min_dst = find_min_neighbours(large_star)
        siblings = coalesce_for_rows(
            large_star.join(min_dst, src_keys), n_edges
        ).select(*by, F.col("least").alias("src"), "dst")
        small_star = normalise_edges(
            union_all(
                siblings,
                coalesce_for_rows(min_dst, n_edges).withColumnRenamed("least", "dst"),
            )
        )
        small_star = checkpointed(coalesce_for_rows(small_star, n_edges))
        if _is_star_forest(small_star, by, n_edges):
            return small_star.withColumnsRenamed({"src": "node", "dst": "root"})
        current = small_star


def _is_star_forest(edges: DataFrame, by: Sequence[str], n_edges: int) -> bool:
    """Return whether every source node has degree 1, which means the algorithm has converged."""
    endpoints = edges.selectExpr(
        *by, "stack(2, src, true, dst, false) AS (node, points)"
    )
    degrees = endpoints.groupBy(*by, "node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return coalesce_for_rows(degrees, n_edges).filter("unsettled").isEmpty()
