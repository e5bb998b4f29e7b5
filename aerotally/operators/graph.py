"""Travel groups: connected parts of the co-travel pair graph.

Nodes are passenger IDs and an edge joins two passengers kept by
``flown_together``.  Components are found with the alternating large-star /
small-star rounds of Kiveris et al. (2014), written as DataFrame joins and
aggregates: every round is a few shuffles over the edge list, the number of
rounds grows with the logarithm of the component size, and no component is
ever gathered into one task.  Edges are stored as (u, v) with u > v as text;
at the fixed point every component is a star around its smallest ID.

Each round's edges are checkpointed to the session's checkpoint folder, so
the plan of round n does not contain rounds 1 to n-1 and a lost executor
recomputes at most one round.  A hub keeps most of a component's edges under
one node; the table of smallest neighbours is checkpointed before the edges
join it, which leaves a plain join that adaptive execution splits by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.cotravel import flown_together
from aerotally.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint()
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    leaves = (
        edges.join(low, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return leaves.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _unsettled(edges: DataFrame) -> int:
    """Nodes that still have several parents or are both parent and child."""
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("child")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("child"))
    )
    per_node = roles.groupBy("n").agg(
        F.sum("child").alias("parents"), F.sum(1 - F.col("child")).alias("children")
    )
    return per_node.where(
        (F.col("parents") > 1) | ((F.col("parents") >= 1) & (F.col("children") >= 1))
    ).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected edge list ``(a, b)``.

    Returns ``node, component`` where ``component`` is the smallest node of
    the component in the order of the node type.  Rounds go on until every
    component is a star; without edges the result is empty.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    while _unsettled(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def travel_groups(flights: DataFrame, min_flights: int = 4) -> DataFrame:
    """Every passenger linked to another by repeated co-travel, with the
    group's smallest ID as ``groupId`` and its number of members."""
    pairs = flown_together(flights, min_flights).select(
        F.col("passenger1Id").alias("a"), F.col("passenger2Id").alias("b")
    )
    members = connected_components(pairs)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("groupSize"))
    return members.join(sizes, "component").select(
        F.col("node").alias("passengerId"), F.col("component").alias("groupId"), "groupSize"
    )


TRAVEL_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT a.passengerId AS x, b.passengerId AS y
  FROM flight_data a JOIN flight_data b ON a.flightId = b.flightId AND a.passengerId <> b.passengerId
  GROUP BY 1, 2 HAVING count(*) >= {min_flights}
), reached AS (
  SELECT x, x AS y FROM pairs UNION SELECT r.x, p.y FROM reached r JOIN pairs p ON r.y = p.x
)
SELECT x AS passengerId, min(y) AS groupId, count(*) AS groupSize FROM reached GROUP BY x
"""
