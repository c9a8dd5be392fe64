"""Connected components via distributed union-find, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from loupe.scratch import stored


def union_find(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in ``edges (a, b)``. A component's root is its smallest node.

    Pass a previous result as ``forest`` to add the edges to it incrementally.

    Each iteration hooks every root to its smallest adjacent root, compresses paths, and rewrites the edges in terms of
    the remaining roots. Two iterations at least halve those roots. No step collects a whole component: minima are
    aggregated before the shuffle, and a skewed root key only appears on the side of a join that Spark can split.
    """
    merged_roots = forest = (
        _hook_and_compress(_normalize_edges(edges)) if forest is None else forest
    )
    while True:
        edges = stored(
            _normalize_edges(
                attach_root(attach_root(edges, "b", merged_roots), "a", merged_roots)
            ).distinct(),
            "links",
        )
        if edges.isEmpty():
            return forest
        merged_roots = _hook_and_compress(edges)
        forest = stored(
            attach_root(forest, "root", merged_roots).unionByName(merged_roots),
            "forest",
        )


def attach_root(
    df: DataFrame, node_col: str, forest: DataFrame, output_col: str | None = None
) -> DataFrame:
    """Look up the root of each node in ``node_col`` and write it to ``output_col``, which defaults to ``node_col``."""
    roots_df = forest.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(roots_df, node_col, "left")
        .withColumn(output_col or node_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    """Set each ``b``'s parent to its smallest ``a``, then apply pointer jumping until every node points to a root."""
    forest = stored(
        edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root")), "forest"
    )
    while not forest.join(
        forest.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        forest = stored(attach_root(forest, "root", forest), "forest")
    return forest
