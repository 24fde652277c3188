"""Connected components over group memberships.

Nodes that share a group are connected, and connections chain.  Labels start as
the node ids and only ever move to smaller ids of the same component.  A round
gives every node the smallest label found in its groups and then follows that
label once (a node takes the label of its label), so chains shorten by about
half each round.  Members of a group are never paired: a group of a million
nodes costs a million rows.  Each round's labels are checkpointed, which cuts
lineage and lets a lost executor's part be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_labels(members: DataFrame, node: str, group: str = "group") -> DataFrame:
    """(``node``, ``label``): the smallest node id of the component of every node
    found in ``members``.  Null nodes and null groups connect nothing."""
    members = members.select(F.col(node).alias("_node"), F.col(group).alias("_group")).dropna().distinct()
    members = members.checkpoint(eager=True)
    labels = members.groupBy("_node").agg(F.min("_node").alias("label")).checkpoint(eager=True)
    while True:
        group_min = members.join(labels, "_node").groupBy("_group").agg(F.min("label").alias("_least"))
        offered = members.join(group_min, "_group").groupBy("_node").agg(F.min("_least").alias("_offer"))
        offered = labels.join(offered, "_node").select("_node", "label", F.least("label", "_offer").alias("_offer"))
        onward = labels.select(F.col("_node").alias("_offer"), F.col("label").alias("_onward"))
        updated = offered.join(onward, "_offer").select(
            "_node", F.col("_onward").alias("label"), (F.col("_onward") < F.col("label")).alias("_moved")
        ).checkpoint(eager=True)
        labels = updated.drop("_moved")
        if not updated.filter("_moved").limit(1).count():
            return labels.withColumnRenamed("_node", node)
