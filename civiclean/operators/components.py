"""Connected components of records linked directly or through shared keys.

Records that share a key (an incident key, a parcel number, an address) are
linked, and links are transitive. A key's records are tied to its smallest
record, one link each, so a hot key never turns into pairs.

The graph then shrinks round by round. Every node points to its smallest
neighbour, the pointers are followed to their ends by repeated doubling, and
each tree becomes one node. A node that stays has absorbed at least one
other, so the nodes halve at least, and the number of rounds is logarithmic
in the size of the largest component, whatever its shape. The loop ends when
no link is left. Every round's tables are written to the shared scratch
folder and deleted once the next round no longer reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.operators.skew import join_in_slices
from civiclean.session import discard, materialize


def _follow_to_roots(parents: DataFrame) -> DataFrame:
    """``node, up`` with every pointer replaced by the end of its chain; roots point to themselves."""
    while True:
        above = parents.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = materialize(parents.join(above, "up").select("node", F.col("top").alias("up"),
                                                              (F.col("top") != F.col("up")).alias("moved")),
                             "component-parents")
        discard(parents)
        parents = jumped
        if parents.where("moved").isEmpty():
            return parents


def components_of_links(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node it is connected with."""
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "component-links")
    labels = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .withColumn("component", F.col("node")), "component-labels")
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("link")).select("link.*")
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        roots = _follow_to_roots(materialize(parents.select("node", F.least("node", "up").alias("up")),
                                             "component-parents"))

        def root_of(name: str, roots: DataFrame = roots) -> DataFrame:
            return roots.select(F.col("node").alias(name), F.col("up").alias(f"{name}_root"))

        relabelled = labels.join(root_of("component"), "component", "left").select(
            "node", F.coalesce("component_root", "component").alias("component"))
        contracted = (links.join(root_of("a"), "a").join(root_of("b"), "b").where("a_root != b_root")
                      .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                      .distinct())
        old = (labels, links, roots)
        labels, links = materialize(relabelled, "component-labels"), materialize(contracted, "component-links")
        discard(*old)
    discard(links)
    return labels


def connected_components(nodes: DataFrame, memberships: DataFrame, node_col: str = "node",
                         key_col: str = "key") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node_col`` (ids comparable with ``<``);
    ``memberships`` has ``node_col`` and ``key_col`` pairs. Nodes without
    keys form components of their own. Returns ``node``, ``component`` and
    ``component_size``.
    """
    shared = memberships.select(F.col(node_col).alias("a"), F.col(key_col).alias("key"))
    first = shared.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("last != b").drop("last")
    found = components_of_links(join_in_slices(shared, first, "key", ["a"]).select("a", "b"))
    labels = (nodes.select(F.col(node_col).alias("node")).distinct().join(found, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_in_slices(labels, sizes, "component", ["node"]).select("node", "component", "component_size")
