"""End-to-end tests for the command-line interface."""

from datetime import datetime

import pytest

from farelake.cli import main
from farelake.plans import QUERIES
from tests import rows
from tests.comparison import assert_rows
from tests.rows import add_seconds, raw_trip


def test_lake_workflow_end_to_end(spark, lake, tmp_path, capsys):
    def run(command, *options):
        return main(
            [
                command,
                "--lake",
                lake.root,
                "--database",
                lake.database,
                *map(str, options),
            ]
        )

    def publish_zone(name):
        zone_csv = tmp_path / f"{name}.csv"
        zone_csv.write_text(f"LocationID,Borough,Zone,service_zone\n4,North,{name},\n")
        assert run("publish-zones", "--source", zone_csv) == 0

    trips_by_month = {
        "2026-02": [raw_trip(), raw_trip(add_seconds(1), fare_amount=0.0)],
        "2026-03": [
            raw_trip(datetime(2026, 3, 2, 8), tip_amount=-1.0),
            raw_trip(add_seconds(2)),
        ],
    }
    for month, trips in trips_by_month.items():
        raw_df = rows.feeds(spark, yellow=trips)["yellow"].drop("year", "month")
        raw_df.write.parquet(f"{tmp_path}/yellow_tripdata_{month}.parquet")
    february, march = (("--period", month) for month in trips_by_month)

    publish_zone("Docks")
    assert run("daily", "--source", tmp_path, "--period", "2026-01") == 1
    assert run("daily", "--source", tmp_path, *february, "--incremental") == 0
    assert run("quarantine", *february) == 0
    assert run("check") == 0

    assert run("land", "--source", tmp_path, *february, "--through", "2026-04") == 0
    assert run("backfill", "--first", "2026-01", "--last", "2026-03") == 0
    assert run("load", *march) == 0
    assert run("screen", *march) == 0
    assert run("merge-late", *march) == 0
    assert run("screen", *march) == 0
    assert_rows(
        spark.read.parquet(lake.resent).select("pickup_datetime"), [(add_seconds(2),)]
    )
    publish_zone("Marina")
    assert run("relabel") == 0
    assert run("compact", *february) == 0
    assert run("repair", *february, "--through", "2026-04") == 0
    assert run("validate", *february) == 1
    assert run("refresh", *february) == 0
    assert run("validate", *february) == 0
    assert run("build") == 0
    assert run("check") == 1
    assert run("freshness", "--as-of", "2026-03-04 08:00") == 0
    assert run("freshness", "--as-of", "2026-03-04 08:01") == 1

    capsys.readouterr()
    assert run("report", "peak_demand_zones", *february) == 0
    assert "Marina" in capsys.readouterr().out
    assert run("violations") == 0
    assert "|tip_pct" in capsys.readouterr().out
    assert run("report", "tip_behaviour", *february, "--output", tmp_path / "tips") == 0
    assert spark.read.parquet(f"{tmp_path}/tips").count() == 1
    assert run("sql", "SELECT upper(pickup_zone) FROM mart_fare_analysis") == 0
    assert "MARINA" in capsys.readouterr().out
    assert run("export", *february) == 0
    exported_df = spark.read.csv(f"{lake.results}/peak_demand_zones", header=True)
    assert_rows(exported_df.select("pickup_zone", "total_trips"), [("Marina", "2")])


def test_query_writes_parquet_and_validates_period_option(spark, odd_dir, tmp_path):
    options = [
        "--tables",
        odd_dir,
        "--period",
        "2025-12",
        "--output",
        f"{tmp_path}/result",
    ]
    assert main(["query", "tip_behaviour", *options]) == 0
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
    with pytest.raises(ValueError, match="does not take a period"):
        main(["query", "metric_rollup", *options])


def test_stream_writes_tables_to_state_directory(spark, odd_dir, tmp_path):
    options = ["--tables", odd_dir, "--state", str(tmp_path)]
    assert main(["stream", "stream_quality_counts", *options]) == 0
    assert not spark.read.parquet(f"{tmp_path}/counts").isEmpty()


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
