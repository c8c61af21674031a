"""Connected components by smallest labels with pointer jumping.

Every node starts with the smallest id among itself and its neighbours. Each
round it takes the smallest label around it and then the label of the node its
label names, so labels travel twice as far each time and the number of rounds
grows with the logarithm of the longest path. The loop ends when no label
changes; there is no limit on rounds.

Rounds are joins of the links with a table of one row per node and grouped
minimums, which combine before the shuffle, so a node with millions of links
is no hotter than any other. Each round's labels are checkpointed: plans stay
small and a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, label`` for every node of the links (columns ``a``, ``b``); the label is its component's smallest id.

    Links have no direction and may repeat; those with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    one_way = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
    labels = labels.select("id", F.least("id", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        moved = labels.join(near, "id").select("id", F.col("label").alias("old"),
                                               F.least("label", "near").alias("label"))
        jumps = moved.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = moved.join(jumps, "label").select("id", F.col("next").alias("label"),
                                                  (F.col("next") != F.col("old")).alias("changed")).checkpoint()
        labels = moved.select("id", "label")
        if moved.where("changed").isEmpty():
            return labels


def bipartite_components(left_nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels for a bipartite graph.

    ``left_nodes`` has one column ``left``; ``edges`` has ``left`` and
    ``right``. Returns ``(left_labels, right_labels)`` with columns
    ``left, label`` and ``right, label``; the label is the smallest left id in
    the node's component.
    """
    checkpoint_dir(left_nodes.sparkSession)
    known = edges.select("left", "right").where(F.col("left").isNotNull() & F.col("right").isNotNull())
    known = known.distinct().checkpoint()
    # All left neighbours of a right node are one component: link each to the smallest.
    first = known.groupBy("right").agg(F.min("left").alias("a"))
    components = connected_components(known.join(first, "right").select("a", F.col("left").alias("b")))
    nodes = left_nodes.select("left").union(known.select("left")).distinct()
    left = (nodes.join(components.withColumnRenamed("id", "left"), "left", "left")
            .select("left", F.coalesce("label", "left").alias("label")).checkpoint())
    right = known.join(left, "left").groupBy("right").agg(F.min("label").alias("label"))
    return left, right
