"""Connected components by hooking and pointer jumping.

Every node keeps a parent, at first itself. A round offers each node, and
the node's present parent, the smallest parent found among its neighbours,
then lets every node adopt its parent's parent. Trees of parents merge and
flatten at once, so a chain of n nodes takes about log n rounds rather than
n. Offers are reduced by ``min`` before they are shuffled, and each round is
stored in the shared folder: plans stay short, and adaptive execution can
split the partition of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.session import stored


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): for every node of an undirected edge list, the
    smallest node that it is connected with. Loops keep lone nodes."""
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = stored(
        one_way.union(one_way.select("other", "node")).where("node is not null and other is not null").distinct(),
        "edges",
    )
    parents = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
    parents = stored(parents, "parents")
    while True:
        offers = (
            edges.join(parents.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("parent").alias("offer"))
            .join(parents, "node")
        )
        hooked = stored(
            offers.select(F.explode(F.array("node", "parent")).alias("node"), F.least("offer", "parent").alias("parent"))
            .groupBy("node")
            .agg(F.min("parent").alias("parent")),
            "hooked",
        )
        above = hooked.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumped = stored(hooked.join(above, "parent").select("node", F.col("next").alias("parent")), "parents")
        settled = jumped.join(parents.withColumnRenamed("parent", "before"), "node").where("parent <> before").isEmpty()
        parents = jumped
        if settled:
            return parents.withColumnRenamed("parent", "component")


def components(memberships: DataFrame, member: str = "member", key: str = "key") -> DataFrame:
    """(member, component) of members that share keys, directly or through
    others; ``component`` is the smallest member id of the group.

    Each key links its members to the smallest of them, so a key with very
    many members adds one edge a member, never pairs.
    """
    pairs = stored(
        memberships.select(F.col(member).alias("m"), F.col(key).alias("k")).where("m is not null").distinct(),
        "memberships",
    )
    smallest = stored(pairs.where("k is not null").groupBy("k").agg(F.min("m").alias("first")), "keys")
    links = pairs.join(smallest, "k", "left").select("m", F.coalesce("first", "m").alias("first"))
    return linked_groups(links, "m", "first").withColumnRenamed("node", member)
