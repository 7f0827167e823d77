"""Check that approximate results stay within their documented error bounds."""

import math
from collections import Counter

from farelake.jobs import quarantine, silver, summaries
from farelake.operators import sketches
from farelake.operators.cleaning import normalize
from farelake.plans import estimates, inputs
from farelake.plans.sql import load_statement
from tests import rows
from tests.comparison import assert_rows, select, values


def index_by_key(records, key_length):
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in records}


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """SELECT pulocationid, is_rush_hour, list_sort(list(trip_duration_mins))
               FROM trip_history WHERE trip_duration_mins > 0 GROUP BY ALL"""
    expected = index_by_key(select(data_dir, exact_sql), 2)
    actual = index_by_key(
        estimates.approx_duration_quantiles(spark, data_dir).collect(), 2
    )
    assert actual.keys() == expected.keys()
    for key, (count, *quantiles) in actual.items():
        (durations,) = expected[key]
        assert count == len(durations)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT pickup_borough, year, month, list((pulocationid, dolocationid))
                FROM trip_history GROUP BY ALL ORDER BY 1, 2, 3"""
    actual = index_by_key(
        estimates.approx_distinct_routes(spark, data_dir).collect(), 3
    )
    cumulative_routes = {}
    for borough, year, month, routes in select(data_dir, exact_sql):
        cumulative_routes.setdefault(borough, set()).update(routes)
        count, *approx_counts = actual.pop((borough, year, month))
        assert count == len(routes)
        for estimate, exact in zip(
            approx_counts,
            (len(set(routes)), len(cumulative_routes[borough])),
            strict=True,
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert not actual


def test_route_sketches_update_incrementally(spark, lake):
    january = [
        rows.silver_trip(month="01", dolocationid=destination) for destination in (1, 2)
    ]
    february = [rows.silver_trip(dolocationid=destination) for destination in (2, 3, 3)]
    summaries.update_route_sketches(rows.history(spark, january), lake.gold)
    sketches_df = summaries.update_route_sketches(
        rows.history(spark, february), lake.gold
    )
    expected = [("North", "2026", "01", 2, 2, 2), ("North", "2026", "02", 3, 2, 3)]
    assert_rows(sketches.distinct_routes(sketches_df), expected)


def assert_heavy_hitters(actual, exact_counts, share):
    total = exact_counts.total()
    assert {
        route for route, count in exact_counts.items() if count >= share * total
    } <= actual.keys()
    for route, (estimate, total_trips) in actual.items():
        assert total_trips == total
        assert (
            exact_counts[route]
            >= share / 2 * total
            >= abs(estimate - exact_counts[route])
        )


def test_heavy_routes_have_no_false_negatives(spark, data_dir):
    routes = select(
        data_dir,
        f"SELECT pulocationid, dolocationid FROM ({load_statement('raw_rows')})",
    )
    actual = index_by_key(estimates.approx_heavy_routes(spark, data_dir).collect(), 2)
    assert_heavy_hitters(
        actual, Counter(route for route in routes if None not in route), share=0.001
    )


def test_heavy_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    destination_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 149 < 3 THEN -2 ELSE id END"
    )
    trips_df = spark.range(60_000, numPartitions=7).selectExpr(
        "1L AS pulocationid", f"{destination_expr} AS dolocationid"
    )
    actual = index_by_key(sketches.heavy_routes(trips_df, share=0.01).collect(), 2)
    assert_heavy_hitters(actual, Counter(map(tuple, trips_df.collect())), share=0.01)


def test_duplicate_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    join_keys = (
        "taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"
    )
    exact_sql = f"""SELECT taxi_type, year, month, count(*), count(known)
                FROM ({load_statement("raw_rows")})
                LEFT JOIN (SELECT DISTINCT {join_keys}, 1 AS known FROM trip_history) USING ({join_keys})
                WHERE seconds + pulocationid + dolocationid IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(select(data_dir, exact_sql), 3)
    actual = index_by_key(estimates.approx_resent_screen(spark, data_dir).collect(), 3)
    assert actual.keys() == expected.keys()
    for key, (count, duplicate_count) in expected.items():
        assert actual[key][0] == count
        assert (
            duplicate_count
            <= actual[key][1]
            <= min(count, duplicate_count + 0.01 * count + 3)
        )


def test_probable_duplicates_are_quarantined_using_persisted_filter(spark, lake):
    raw_df = normalize(
        rows.feeds(spark, yellow=[rows.raw_trip()] * 50 + [rows.raw_trip(seconds=901)])
    )
    for loaded_trip in rows.silver_trip(), rows.silver_trip(
        rows.add_seconds(30 * 86400)
    ):
        summaries.update_trip_filter(rows.history(spark, [loaded_trip]), lake.gold)
        quarantine.quarantine_probable_duplicates(
            raw_df, summaries.load_trip_filter(spark, lake.gold), lake.resent
        )
        assert (
            values(spark.read.parquet(lake.resent), "dropoff_datetime")
            == [rows.add_seconds(900)] * 50
        )


def test_trip_filter_is_rebuilt_only_for_changed_months(spark, lake):
    trips_table = silver.trips_table(spark, lake.silver)
    march = rows.add_seconds(30 * 86400)
    candidates = [
        rows.silver_trip(),
        rows.silver_trip(march),
        rows.silver_trip(rows.add_seconds(60)),
    ]
    candidates_df = rows.history(spark, candidates).selectExpr(
        "*", "to_date(pickup_datetime) AS day"
    )

    def refresh():
        rebuilt_months = summaries.refresh_trip_filter(trips_table, lake.gold)
        matched_df = summaries.load_trip_filter(spark, lake.gold).screen(
            candidates_df, on="day"
        )
        return sorted(map(str, rebuilt_months)), matched_df.count()

    trips_table.store(rows.history(spark, candidates[:2]))
    assert refresh() == (["2026-02", "2026-03"], 2)
    assert refresh() == ([], 2)
    trips_table.append(rows.history(spark, candidates[2:]))
    assert refresh() == (["2026-02"], 3)
    trips_table.replace([("2026", "03")], trips_table.no_rows())
    assert refresh() == (["2026-03"], 2)


def test_key_filter_false_positive_rate_is_within_bound(spark):
    keys_df = spark.range(200_000).selectExpr("id", "id % 3 AS part")
    key_filter = sketches.KeyFilter.of(
        keys_df.filter("id < 100000"), ["id"], by=["part"]
    )
    assert (
        key_filter.screen(keys_df.filter("id < 100000"), on="part").count() == 100_000
    )
    assert (
        key_filter.screen(keys_df.filter("id >= 100000"), on="part").count()
        < 100_000 / 400
    )


def test_sample_is_aggregated_by_fare(spark):
    trips_df = spark.range(10_000).selectExpr("id", "id % 5 AS fare")
    assert_rows(
        sketches.repeatable_sample(trips_df, 10, ["fare"]),
        [(fare, 200) for fare in range(5)],
    )


def test_sampled_trip_and_revenue_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT year, month, taxi_type, count(*), sum(fare_amount),
                       15 * sqrt(sum(fare_amount ** 2)) + 30 * max(fare_amount)
                FROM ({load_statement("paid_trips")}) GROUP BY ALL"""
    expected = index_by_key(select(data_dir, exact_sql), 3)
    actual = index_by_key(
        estimates.sampled_revenue_estimate(spark, data_dir).collect(), 3
    )
    assert actual.keys() == expected.keys()
    for key, (count, revenue, tolerance) in expected.items():
        sample_size, estimated_trips, estimated_revenue, error = actual[key]
        assert estimated_trips == 10 * sample_size
        assert abs(estimated_trips - count) <= 15 * math.sqrt(count) + 30
        assert abs(estimated_revenue - revenue) <= tolerance
        assert (error > 0) == (sample_size > 0)


def test_sample_is_independent_of_partitioning(spark, odd_dir):
    trips_df = inputs.read_paid_history(spark, odd_dir)
    expected = sketches.sampled_revenue_estimate(trips_df).collect()
    assert_rows(sketches.sampled_revenue_estimate(trips_df.repartition(5)), expected)


def test_samples_ten_percent_of_identical_rows(spark):
    estimate_df = sketches.sampled_revenue_estimate(
        rows.history(spark, [rows.silver_trip()] * 100)
    )
    assert_rows(estimate_df, [("2026", "02", "yellow", 10, 100, 1000.0, 300.0)])
