"""Distributed connected components using hooking and pointer jumping.

Components are stored in a ``roots`` DataFrame, with a (``node``, ``root``) row for every node
except the smallest in its component. Aggregations are combined map-side before the shuffle, and
adaptive query execution can split the skewed keys of every join, so a single component may contain
most of the graph.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.steps import IntermediateStore
from starsift.plans.sizing import create_local_df


def empty_roots(spark: SparkSession) -> DataFrame:
    """Return an empty root mapping, in which every node is its own component."""
    return create_local_df(spark, [], "node long, root long")


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def merge_components(
    roots: DataFrame, edges: DataFrame, steps: IntermediateStore
) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated roots.

    Columns ``a`` and ``b`` of ``edges`` must contain current roots. Each iteration hooks every root
    onto its smallest neighbour and compresses paths, repeating while edges still connect different
    trees. Every two iterations at least halve the number of components that have edges.
    """
    while True:
        endpoints = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
        edges, num_edges = steps.store_and_measure(
            edges.filter("a != b").select(endpoints), F.count("*")
        )
        if not num_edges:
            return roots
        new_parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        roots = _compress_paths(roots.unionByName(new_parents), steps)
        edges = with_root(with_root(edges, "a", roots, "a"), "b", roots, "b")


def _compress_paths(parents: DataFrame, steps: IntermediateStore) -> DataFrame:
    """Point every node directly at its root. Each iteration divides the tree depth by three."""
    while True:
        first_jump = with_root(parents, "root", parents, "above")
        second_jump = with_root(first_jump, "above", parents, "root")
        compressed, num_changed = steps.store_and_measure(
            second_jump, F.count_if(F.expr("root != above"))
        )
        parents = compressed.select("node", "root")
        if not num_changed:
            return parents
