"""Connected components over links, by star contraction.

Each round rewires every link towards the smallest record its ends know of: first
every record hands its larger neighbours to its smallest one, then every record hands
all it points at to the smallest of them. Chains shorten by a constant factor per
round, so the number of rounds grows with the logarithm of the longest chain, and
the loop ends when a round changes nothing. A round is joins and partially
aggregated minima; no record's neighbours are gathered in one row or task. Every
round's links are checkpointed to the shared folder, so a lost executor costs one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def _contract(links: DataFrame) -> DataFrame:
    """One round over (u, v) links with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(low.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest node.

    ``links`` holds pairs of nodes in either order; repeated links, links of a node to
    itself and links with a null end are allowed, and the latter are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    ends = links.where(a.isNotNull() & b.isNotNull())
    alone = ends.where(a == b).select(a.alias("node"), a.alias("component"))
    links = ends.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    # Two sets of links are the same if their counts and combined hashes are.
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))]
    links = links.checkpoint(eager=True)
    before = links.agg(*mark).first()
    while before[0]:
        links = _contract(links).checkpoint(eager=True)
        after = links.agg(*mark).first()
        if after == before:
            break
        before = after
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def group_links(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, other): each node linked to the smallest node of each of its groups.

    This connects what sharing a group connects, with one link per membership instead
    of one per pair.
    """
    pairs = memberships.select(F.col(node).alias("node"), F.col(group).alias("_group"))
    smallest = pairs.groupBy("_group").agg(F.min("node").alias("other"))
    return pairs.join(smallest, "_group").select("node", "other")
