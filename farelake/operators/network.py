"""Graph algorithms on the trip network, with locations as nodes and routes as edges.

Trips are scanned once to compute route counts or durations. Each iteration joins its state to that
edge table and aggregates. Periodic checkpoints to shared scratch storage truncate the lineage.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.measures import group_total, running_total, sum_where
from farelake.functions.money import to_hundredths, round_to_integer
from farelake.functions.wallclock import SECONDS_PER_MINUTE
from farelake.operators.demand import count_trips
from farelake.operators.staging import has_plausible_duration
from farelake.schemas import ROUTE_KEY
from farelake.sources.storage import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize_with_metrics,
)

_ORIGIN, _DESTINATION = ROUTE_KEY


def _location_totals(routes: DataFrame) -> DataFrame:
    """Return total `departures` and `arrivals` for every origin or destination location."""
    endpoints = routes.unpivot("trip_count", list(ROUTE_KEY), "end", "location_id")
    return endpoints.groupBy("location_id").agg(
        sum_where(F.col("end") == _ORIGIN, "trip_count").alias("departures"),
        sum_where(F.col("end") == _DESTINATION, "trip_count").alias("arrivals"),
    )


def zone_flow_rank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_interval: int = 20,
) -> DataFrame:
    """Compute the PageRank of each location, with routes weighted by trip count.

    With probability `damping`, the random walk follows a random outgoing trip. Otherwise, or if
    there are no outgoing trips, it teleports to a random location. Iteration stops when the L1
    change in ranks over one step is within `tolerance`.
    """
    routes, _ = materialize_with_metrics(count_trips(trips, *ROUTE_KEY))
    locations, metrics = materialize_with_metrics(_location_totals(routes))
    uniform_rank = 1 / max(metrics["count"], 1)

    # Zero-weight self-loops retain locations with no incoming trips and expose the previous rank.
    edge_weight = damping * F.col("trip_count") / group_total("trip_count", [_ORIGIN])
    self_loops = locations.select("location_id", "location_id", F.lit(0.0))
    edges = (
        routes.select(*ROUTE_KEY, edge_weight)
        .union(self_loops)
        .toDF("location_id", "next", "weight")
    )
    edges, metrics = materialize_with_metrics(edges)
    edges = broadcast_if_small(edges, metrics["count"])

    rank, weight = F.col("flow_rank"), F.col("weight")
    destination = F.col("next").alias("location_id")
    new_rank = (F.sum(weight * rank) + (1 - damping) * uniform_rank).alias("flow_rank")
    old_rank = F.max(F.when(weight == 0, rank)).alias("earlier")

    # Rank at dangling nodes is not redistributed. This scales all ranks by the same factor,
    # which the final normalization removes.
    ranks = locations.withColumn("flow_rank", F.lit(uniform_rank))
    delta = math.inf
    rank_sum = 1.0
    checkpointer = IterationCheckpointer()
    while delta and delta > tolerance:
        for _ in range(checkpoint_interval):
            ranks = (
                ranks.join(edges, "location_id")
                .groupBy(destination)
                .agg(new_rank, old_rank)
            )
        ranks, metrics = checkpointer.advance(
            ranks, change=F.sum(F.abs(rank - F.col("earlier"))), total=F.sum(rank)
        )
        delta = metrics["change"]
        rank_sum = metrics["total"]
    ranked_locations = locations.join(ranks, "location_id")
    return ranked_locations.select(
        *locations.columns, (rank / rank_sum).alias("flow_rank")
    )


def zone_catchments(trips: DataFrame, jumps_per_checkpoint: int = 7) -> DataFrame:
    """Find the connected components formed by linking each location to its top destination.

    Trips within a single location do not form edges. Each node has one successor (itself if it has
    no edge), so every walk ends in a cycle and each component has exactly one. Pointer jumping
    multiplies the walk length, so a few jobs are enough for every walk to traverse its cycle.
    """
    routes, _ = materialize_with_metrics(count_trips(trips, *ROUTE_KEY))
    top_destination = F.min_by(
        _DESTINATION, F.struct(-F.col("trip_count"), _DESTINATION)
    )
    edges = (
        routes.filter(F.col(_ORIGIN) != F.col(_DESTINATION))
        .groupBy(F.col(_ORIGIN).alias("location_id"))
        .agg(top_destination.alias("main_destination"))
    )
    locations = _location_totals(routes).join(edges, "location_id", "left")
    locations, metrics = materialize_with_metrics(locations)
    location_count = metrics["count"]

    def extend_walks(walks: DataFrame, extensions: DataFrame) -> DataFrame:
        """Extend each walk from its `reached` node, setting `cycle` to the extension's minimum ID."""
        suffixes = extensions.select("location_id", "reached", "lowest").toDF(
            "reached", "further", "cycle"
        )
        joined = walks.drop("cycle").join(
            broadcast_if_small(suffixes, location_count), "reached"
        )
        return joined.selectExpr(
            "location_id",
            "further AS reached",
            "least(lowest, cycle) AS lowest",
            "cycle",
        )

    walk_length = 1
    checkpointer = IterationCheckpointer()
    walks = locations.select(
        "location_id",
        F.coalesce("main_destination", "location_id").alias("reached"),
        F.col("location_id").alias("lowest"),
    )
    while walk_length < location_count:
        walks, _ = checkpointer.advance(
            reduce(extend_walks, [walks] * jumps_per_checkpoint)
        )
        walk_length *= jumps_per_checkpoint

    members = locations.join(extend_walks(walks, walks), "location_id")
    catchments = members.groupBy("cycle").agg(
        F.min("location_id").alias("catchment_id"),
        F.count("*").alias("catchment_size"),
        F.sum("departures").alias("catchment_trips"),
    )
    assignments = members.select("cycle", "location_id", "main_destination")
    return assignments.join(catchments, "cycle").drop("cycle")


def _median_route_durations(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the lower median `seconds` per route with at least `min_trips`, excluding self-loops."""
    seconds = round_to_integer(
        to_hundredths(F.col("trip_duration_mins") * SECONDS_PER_MINUTE) / 100
    ).cast("bigint")
    valid_trips = trips.filter(
        has_plausible_duration() & (F.col(_ORIGIN) != F.col(_DESTINATION))
    )
    return (
        count_trips(valid_trips, *ROUTE_KEY, seconds.alias("seconds"))
        .withColumn("so_far", running_total("trip_count", ROUTE_KEY, ["seconds"]))
        .withColumn("all", group_total("trip_count", ROUTE_KEY))
        .filter((F.col("all") >= min_trips) & (2 * F.col("so_far") >= F.col("all")))
        .groupBy(
            F.col(_ORIGIN).alias("origin_id"),
            F.col(_DESTINATION).alias("destination_id"),
        )
        .agg(F.min("seconds").alias("seconds"))
    )


def zone_travel_times(
    trips: DataFrame, min_trips: int = 2, checkpoint_interval: int = 3
) -> DataFrame:
    """Compute all-pairs shortest travel times over the observed routes.

    Runs Bellman-Ford from all origins at once, partitioned by origin. Iteration n extends only the
    n-edge paths found by the previous iteration. Ties go to the path with fewer edges.
    """
    pair_key = ["origin_id", "destination_id"]
    routes, metrics = materialize_with_metrics(
        _median_route_durations(trips, min_trips), growing=F.count("*")
    )

    # Encode cost as seconds * base + edge count, so one value orders paths by time, then length.
    base = metrics["count"] + 1
    cost = F.col("cost")
    edge_count = F.col("cost") % base
    paths = routes.select(*pair_key, (F.col("seconds") * base + 1).alias("cost"))
    # A zero-cost self-loop at each destination retains a path alongside its extensions.
    self_loops = routes.select("destination_id", "destination_id", F.lit(0)).distinct()
    edges = broadcast_if_small(
        paths.union(self_loops).toDF("via", "next", "leg_cost"), 2 * base
    )

    path_length = 1
    checkpointer = IterationCheckpointer()
    while metrics["growing"]:
        paths = paths.repartition(_get_shuffle_partitions(trips), "origin_id")
        for _ in range(checkpoint_interval):
            frontier_node = F.when(edge_count == path_length, F.col("destination_id"))
            paths = (
                paths.join(edges, frontier_node == F.col("via"), "left")
                .groupBy(
                    "origin_id",
                    F.coalesce("next", "destination_id").alias("destination_id"),
                )
                .agg(F.min(cost + F.coalesce("leg_cost", F.lit(0))).alias("cost"))
            )
            path_length += 1
        paths, metrics = checkpointer.advance(
            paths.filter(F.col("origin_id") != F.col("destination_id")),
            growing=F.count_if(edge_count == path_length),
        )

    return paths.join(routes, pair_key, "left").select(
        *pair_key,
        F.expr(f"cost DIV {base}").alias("travel_seconds"),
        edge_count.cast("int").alias("leg_count"),
        F.col("seconds").alias("direct_seconds"),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, to spread a small table before a fan-out join."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def flow_matrix_balancing(
    trips: DataFrame,
    recent_trips: DataFrame,
    num_iterations: int = 20,
    checkpoint_interval: int = 10,
) -> DataFrame:
    """Scale the origin-destination matrix to the pickup and dropoff totals of `recent_trips`.

    Uses iterative proportional fitting: each iteration scales the rows, then the columns. A cell is
    always its count times an origin factor and a destination factor, so only the factors are
    updated. Recent trips whose origin or destination is not in the matrix are excluded from the
    totals.
    """
    cells, metrics = materialize_with_metrics(count_trips(trips, *ROUTE_KEY))
    recent_counts = count_trips(recent_trips, *ROUTE_KEY)
    for endpoint in ROUTE_KEY:
        recent_counts = recent_counts.join(cells.select(endpoint).distinct(), endpoint)
    recent_counts, _ = materialize_with_metrics(recent_counts)
    for endpoint in ROUTE_KEY:
        targets = recent_counts.groupBy(endpoint).agg(
            F.sum("trip_count").alias(f"{endpoint}_target")
        )
        cells = cells.join(targets, endpoint, "left")
    cells, _ = materialize_with_metrics(cells)
    matrix = broadcast_if_small(cells, metrics["count"])

    def fit_factors(endpoint: str, other_factors: DataFrame) -> DataFrame:
        """Compute the factors that scale each `endpoint` location's cells to its target total."""
        factor = F.expr(
            f"coalesce(try_divide(max({endpoint}_target), sum(trip_count * factor)), 0)"
        )
        cells_with_factors = other_factors.join(matrix, other_factors.columns[0])
        return cells_with_factors.groupBy(endpoint).agg(factor.alias("factor"))

    destination_factors = cells.select(
        _DESTINATION, F.lit(1.0).alias("factor")
    ).distinct()
    checkpointer = IterationCheckpointer()
    for remaining in reversed(range(num_iterations)):
        origin_factors = fit_factors(_ORIGIN, destination_factors)
        if remaining % checkpoint_interval == 0:
            origin_factors, _ = checkpointer.advance(origin_factors)
        destination_factors = fit_factors(_DESTINATION, origin_factors)

    balanced_trips = F.col("trip_count") * F.col("origin_factor") * F.col("factor")
    return (
        cells.join(origin_factors.toDF(_ORIGIN, "origin_factor"), _ORIGIN)
        .join(destination_factors, _DESTINATION)
        .select(*ROUTE_KEY, "trip_count", balanced_trips.alias("balanced_trips"))
        .withColumnRenamed("trip_count", "history_trips")
    )
