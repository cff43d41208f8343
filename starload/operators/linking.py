"""Connected components of linked records.

Records linked through shared keys (``connected_components``) or by pairs
(``link_components``) are grouped, and each group is named by its smallest
record id.

The pairs are rewired by alternating stars until nothing changes: first every
node hangs its larger neighbours on its smallest one, then its smaller
neighbours. The number of pairs never grows, pairs that become equal are
dropped, and the rounds needed grow with the logarithm of the longest chain, so
no limit on them is set. A key or node that very many records share is
reduced by grouped minimums before the shuffle; no step pairs records within a
key. Pairs are written to the shared folder each round, so a lost executor
costs one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored

log = logging.getLogger(__name__)


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def link_components(pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` of bigint ids -> ``(node, component)`` for every node in a pair.

    Pairs may repeat and run in either direction; a pair of one node with
    itself, or with null, links nothing.
    """
    pairs = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state, rounds = None, 0
    while True:
        summary = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(summary) == state or not summary[0]:
            break
        state, rounds = tuple(summary), rounds + 1
        # Each node hangs the neighbours above it on the smallest of its neighbours and itself.
        around = _both_ways(pairs)
        low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = (around.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Then it hangs itself and the neighbours below it on the smallest of these.
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(lower.unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
    log.info("components settled after %d rounds", rounds)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame, node: str = "node", key: str = "key",
                         sizes: bool = False) -> DataFrame:
    """``edges(node, key)`` -> ``(node, component)``, plus ``size`` when ``sizes``.

    Nodes are bigint ids. A node must appear at least once; give it a null key
    to keep it alone. ``component`` is the smallest node id of the node's
    component. Every node of a key is paired with the key's smallest node only.
    """
    edges = edges.select(F.col(node).alias("node"), F.col(key).alias("key"))
    linked = edges.where("key is not null")
    shared = (linked.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("key", "low"))
    labels = link_components(linked.join(shared, "key").select(F.col("node").alias("a"), F.col("low").alias("b")))
    columns = [F.col("node").alias(node), F.coalesce("component", "node").alias("component")]
    if sizes:
        counted = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        labels = labels.join(counted, "component")
        columns.append(F.coalesce("size", F.lit(1)).cast("bigint").alias("size"))
    return edges.select("node").distinct().join(labels, "node", "left").select(*columns)


def component_sizes(components: DataFrame, node: str = "node") -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(node, "component", "size")
