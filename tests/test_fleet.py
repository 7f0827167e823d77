"""Compare the fleet size estimate with the exact minimum from maximum bipartite matching."""

import random

import pytest

from farelake.operators.fleet import TransferTimes, minimum_fleet_size
from farelake.plans import analytics
from tests import rows


def generate_daily_trips(rng, day, count):
    def generate_trip():
        origin = rng.randrange(6)
        destination = rng.randrange(6)
        return rows.silver_trip(
            rows.add_seconds(86400 * day + 60 * rng.randrange(240)),
            seconds=60 * rng.randrange(1, 30),
            pulocationid=origin,
            pickup_borough=str(origin // 3),
            dolocationid=destination,
            dropoff_borough=str(destination // 3),
        )

    trips = [generate_trip() for _ in range(count)]
    return trips + trips[:3]


def compute_reference_min_fleet_size(trips, transfer_times=TransferTimes()):
    def can_follow(trip, next_trip):
        if trip["dolocationid"] == next_trip["pulocationid"]:
            minutes = transfer_times.same_location
        elif trip["dropoff_borough"] == next_trip["pickup_borough"]:
            minutes = transfer_times.same_borough
        else:
            minutes = transfer_times.citywide
        return (
            rows.add_seconds(60 * minutes, trip["dropoff_datetime"])
            <= next_trip["pickup_datetime"]
        )

    adjacency = [
        [j for j, other in enumerate(trips) if can_follow(trip, other)]
        for trip in trips
    ]
    predecessor = {}

    def augment_matching(i, visited):
        for j in adjacency[i]:
            if j not in visited:
                visited.add(j)
                if j not in predecessor or augment_matching(predecessor[j], visited):
                    predecessor[j] = i
                    return True
        return False

    return len(trips) - sum(augment_matching(i, set()) for i in range(len(trips)))


def test_exact_minimum_is_within_bounds_and_close_to_estimate(spark):
    rng = random.Random(3)
    daily_trips = [
        generate_daily_trips(rng, day, count=1 + 8 * day) for day in range(25)
    ]
    trips_df = rows.history(spark, [trip for trips in daily_trips for trip in trips])
    actual = minimum_fleet_size(trips_df).orderBy("service_date").collect()
    exact_sizes = [compute_reference_min_fleet_size(trips) for trips in daily_trips]
    for row, trips, exact_size in zip(actual, daily_trips, exact_sizes, strict=True):
        assert row.trip_count == len(trips)
        assert row.fleet_lower_bound <= exact_size <= row.fleet_size
    assert sum(row.fleet_size for row in actual) <= 1.25 * sum(exact_sizes)


@pytest.mark.parametrize(
    ("gap", "place", "vehicles"),
    [
        (3, {"pulocationid": 7, "pickup_borough": "South"}, 1),
        (2, {"pulocationid": 7, "pickup_borough": "South"}, 2),
        (15, {"pulocationid": 8, "pickup_borough": "South"}, 1),
        (14, {"pulocationid": 8, "pickup_borough": "South"}, 2),
        (30, {}, 1),
        (29, {}, 2),
    ],
)
def test_required_transfer_time_increases_with_distance(spark, gap, place, vehicles):
    trips = [
        rows.silver_trip(),
        rows.silver_trip(rows.add_seconds(900 + 60 * gap), **place),
    ]
    assert minimum_fleet_size(rows.history(spark, trips)).first().fleet_size == vehicles


def test_fleet_size_equals_trip_count_minus_links(spark, data_dir):
    for row in analytics.minimum_fleet_size(spark, data_dir).collect():
        link_count = (
            row.same_location_links + row.same_borough_links + row.citywide_links
        )
        assert (
            1 <= row.fleet_lower_bound <= row.fleet_size == row.trip_count - link_count
        )


def test_rejects_transfer_times_that_decrease_with_distance():
    with pytest.raises(ValueError):
        TransferTimes(same_location=20, same_borough=10)
