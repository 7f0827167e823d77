"""Districts: groups of locations that exchange more trips than chance would give.

The search starts from the boroughs and raises modularity by the two steps of the Louvain method
(Blondel et al., 2008): moving single locations and merging whole communities. All improving moves
are tried at once. If together they do not help, as when two locations swap places, only the better
half is tried, down to the single best, which always helps.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.measures import group_total, sum_where
from farelake.operators.demand import count_trips
from farelake.operators.zones import look_up
from farelake.schemas import ROUTE
from farelake.sources.storage import Steps, materialize, materialize_measured


class _Graph(NamedTuple):
    """Edges (node, neighbour, weight) in both directions, and the sum of their weights."""

    edges: DataFrame
    weight: float


class _Division(NamedTuple):
    """Rows of node, degree, community, best `target` and its `gain`, with their totals."""

    nodes: DataFrame
    modularity: float
    movers: int
    scratch: Steps


def _assess(graph: _Graph, members: DataFrame, min_gain: float) -> _Division:
    """Find the modularity of (node, degree, community) rows, and each node's best move."""
    members = members.withColumn("volume", group_total("degree", ["community"]))
    neighbours = members.select("node", "community", "volume").toDF(
        "neighbour", "target", "size"
    )
    ties = (
        graph.edges.join(neighbours, "neighbour")
        .groupBy("node", "target", "size")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(F.col("node") == F.col("neighbour"), F.col("weight"))).alias(
                "loop"
            ),
        )
    )

    # A node's pull toward a group is its trips with the group minus those that chance would give.
    chance = F.col("degree") / graph.weight
    at_home = F.col("target") == F.col("community")
    inside = sum_where(at_home, "weight")
    others_at_home = F.col("volume") - F.col("degree")
    home_pull = inside - F.coalesce(F.sum("loop"), F.lit(0)) - chance * others_at_home
    pull = (F.col("weight") - chance * F.col("size")).alias("pull")
    best = F.max(F.when(~at_home, F.struct(pull, "target")))
    scratch = Steps()
    nodes, measured = scratch.advance(
        ties.join(members, "node")
        .groupBy("node", "degree", "community", "volume")
        .agg(
            inside.alias("inside"),
            best["target"].alias("target"),
            (2 * (best["pull"] - home_pull) / graph.weight).alias("gain"),
        ),
        inside=F.sum("inside"),
        expected=F.sum(F.col("degree").cast("decimal(19,0)") * F.col("volume")).cast(
            "double"
        ),
        movers=F.count_if(F.col("gain") > min_gain),
    )
    excess = (measured["inside"] or 0) - (measured["expected"] or 0) / graph.weight
    return _Division(nodes, excess / graph.weight, measured["movers"], scratch)


def _settle(graph: _Graph, division: _Division, min_gain: float) -> _Division:
    """Move nodes between communities until no single move gains over `min_gain`.

    Only the division that is returned keeps its scratch space.
    """
    tried = division.movers
    while division.movers:
        best = division.nodes.orderBy(F.desc("gain"), "node").limit(tried)
        members = division.nodes.select("node", "degree", "community")
        moved = members.join(best.select("node", "target"), "node", "left").select(
            "node", "degree", F.coalesce("target", "community").alias("community")
        )
        attempt = _assess(graph, moved, min_gain)
        if tried == 1 or attempt.modularity > division.modularity + min_gain:
            discarded = division
            division = attempt
            tried = attempt.movers
        else:
            discarded, tried = attempt, tried // 2
        discarded.scratch.release(graph.edges.sparkSession)
    return division


def _contract(graph: _Graph, nodes: DataFrame) -> tuple[_Graph, DataFrame]:
    """The graph whose nodes are the communities, each alone in a community of its own."""
    edges = graph.edges
    for end in ("node", "neighbour"):
        labels = nodes.select(F.col("node").alias(end), "community")
        edges = edges.join(labels, end).drop(end).withColumnRenamed("community", end)
    edges = edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    members = nodes.groupBy("community").agg(F.sum("degree").alias("degree"))
    return _Graph(edges, graph.weight), members.withColumn("node", F.col("community"))


def zone_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 5e-5
) -> DataFrame:
    """Divide the locations so that no move or merge raises modularity by over `min_gain`.

    The result is at least as good as the division by borough, and does not depend on row order.
    """
    routes = count_trips(trips.filter(F.col(ROUTE[0]) != F.col(ROUTE[1])), *ROUTE)
    both_ways = F.explode(F.create_map(*ROUTE, *reversed(ROUTE))).alias(
        "node", "neighbour"
    )
    edges, measured = materialize_measured(
        routes.select(both_ways, F.col("trip_count").alias("weight")),
        weight=F.sum("weight"),
    )
    graph = _Graph(edges, float(measured["weight"] or 1))

    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    members = materialize(
        look_up(degrees, zones, "node", borough="borough").select(
            "node",
            "degree",
            F.min("node").over(Window.partitionBy("borough")).alias("community"),
        )
    )
    while True:
        division = _settle(graph, _assess(graph, members, min_gain), min_gain)
        coarse_graph, communities = _contract(graph, division.nodes)
        unmerged = _assess(coarse_graph, communities, min_gain)
        if not unmerged.movers:
            break
        merged = _settle(coarse_graph, unmerged, min_gain).nodes.select(
            "node", "community"
        )
        members = division.nodes.join(
            merged.toDF("community", "merged"), "community"
        ).select("node", "degree", F.col("merged").alias("community"))

    return division.nodes.select(
        F.col("node").alias("location_id"),
        F.col("degree").alias("trip_ends"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
        F.lit(division.modularity).alias("modularity"),
    )
