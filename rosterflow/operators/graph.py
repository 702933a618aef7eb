"""Connected components of a node-key membership graph, as iterated DataFrame joins.

Nodes that share a key belong together, transitively.  Each round every key
takes the smallest label of its nodes and every node the smallest label of its
keys (two partial aggregations and two joins on the keys); then every node also
takes its label's own label (pointer jumping, one more join), which makes long
chains settle in a logarithmic number of rounds.  Rounds repeat until no label
changes.  Labels are checkpointed into the shared folder every
round, so the lineage stays short and a lost executor costs one round at most.
A key shared by very many nodes is reduced by the partial ``min`` before its
shuffle, and its skewed join partition is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import shared_dir


def connected_components(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``members`` has ``node`` and ``key``.
    Returns ``node, component``.
    """
    shared_dir(nodes.sparkSession)
    edges = (members.join(nodes.select("node").distinct(), "node", "left_semi")
             .select("node", "key").distinct().checkpoint(eager=True))
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:  # labels only fall, so they settle
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = (edges.join(key_label, "key").groupBy("node")
                   .agg(F.min("key_label").alias("offered")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", "label",
                           F.least(F.col("label"), F.coalesce("offered", "label")).alias("new_label")))
        # a label is always a node of the same component, so its label is too
        hop = stepped.select(F.col("node").alias("_via"), F.col("new_label").alias("_hop"))
        updated = (stepped.join(hop, stepped.new_label == hop._via, "left")
                   .select("node", "label",
                           F.least(F.col("new_label"), F.coalesce("_hop", "new_label")).alias("new_label"))
                   .checkpoint(eager=True))
        changed = updated.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = updated.select("node", F.col("new_label").alias("label"))
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
