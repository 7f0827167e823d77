"""Tests that cross-file duplicate detection limits the number of rows per task."""

from unittest import mock

from pyspark.sql import functions as F

from farelake.operators.audits import cross_file_repeats
from farelake.operators.cleaning import normalize
from farelake.session import temporary_settings
from tests import rows
from tests.comparison import assert_rows
from tests.rows import add_seconds, raw_trip


def test_counts_files_only_for_duplicated_trips(spark):
    unique_trips = [raw_trip(add_seconds(offset)) for offset in range(200)]
    duplicates = [raw_trip(), raw_trip(month="03"), raw_trip(add_seconds(2))]
    null_key_trips = [
        raw_trip(pulocationid=None, month=month) for month in ("02", "03")
    ]
    feeds = rows.feeds(
        spark,
        yellow=unique_trips + duplicates + null_key_trips,
        green=[raw_trip(add_seconds(1))],
    )
    normalized_df = normalize(feeds)
    df_class = type(normalized_df)
    with mock.patch.object(
        df_class, "groupBy", autospec=True, side_effect=df_class.groupBy
    ) as spy:
        duplicates_df = cross_file_repeats(normalized_df)

    group_by_inputs = [
        call.args[0]
        for call in spy.call_args_list
        if "taxi_type" in map(str, call.args)
    ]
    assert [df.count() for df in group_by_inputs] == [7]
    assert_rows(
        duplicates_df,
        [
            (add_seconds(0), add_seconds(900), 4, 7, 2, 3, False, "2026-02", "2026-03"),
            (add_seconds(1), add_seconds(901), 4, 7, 2, 2, True, "2026-02", "2026-02"),
        ],
    )


def test_scales_shuffle_partitions_for_fully_duplicated_file(spark):
    trips = [
        raw_trip(add_seconds(i), month=month)
        for i in range(200)
        for month in ("02", "03")
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    no_coalescing = temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with no_coalescing, mock.patch("farelake.session._ROWS_IN_MEMORY", 40):
        duplicates_df = cross_file_repeats(normalize(rows.feeds(spark, yellow=trips)))

    assert_rows(duplicates_df.select("file_count", "row_count"), [(2, 2)] * 200)
    rows_per_task_df = (
        duplicates_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_task_df.agg(F.max("count")).first()[0] <= 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
