"""Connected components of a graph represented as an edge DataFrame."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from playstrata.sources.workspace import stage

STEPS_PER_HASH = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour to the ``root`` that identifies its component.

    ``links`` holds the undirected edges ``(a, b)``. Each iteration contracts every node into the
    node with the minimum hash among itself and its neighbours. With a new hash seed, this shrinks
    any graph by a constant factor in expectation, so the iteration count is logarithmic in the
    graph size (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each seed is reused for a few iterations, during which the minimum node keeps absorbing its
    neighbours. Near-duplicate clusters have a small diameter, so they converge in a few iterations
    regardless of size.

    Neighbours are partially aggregated before the shuffle, and each join reads staged tables so
    that adaptive query execution can split partitions skewed by high-degree nodes.
    """
    root_mappings = []
    links = stage(_simplify_edges(links))
    for step in count():
        if links.isEmpty():
            break
        root_mappings.append(
            stage(_lowest_neighbours(links, seed=step // STEPS_PER_HASH))
        )
        links = stage(
            _simplify_edges(
                _replace_with_roots(
                    _replace_with_roots(links, "a", root_mappings[-1]),
                    "b",
                    root_mappings[-1],
                )
            )
        )
    roots = root_mappings.pop() if root_mappings else links.toDF("node", "root")
    for mapping in reversed(root_mappings):
        roots = _replace_with_roots(mapping, "root", roots)
    return roots


def _simplify_edges(links: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return links.filter("a != b").select(*endpoints).distinct()


def _lowest_neighbours(links: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("root"))
        for endpoint in "ab"
    )
    candidates = links.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["root"].alias("root"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = df.join(roots.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")
