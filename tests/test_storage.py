"""Tests for partitioned tables, scratch storage, CSV I/O and the catalog, including failed writes."""

from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import Period
from farelake.functions.columns import create_literal_df
from farelake.schemas import BIGINT, STRING, schema_of
from farelake.sources import catalog, csv_files, storage, zones
from farelake.sources.partitioned import PartitionedTable
from tests import rows
from tests.comparison import assert_rows
from tests.faults import InjectedFailure, fail_first_task_attempt, inject_failure

SCHEMA = schema_of(value=BIGINT, month=STRING, feed=STRING)
STORED_ROWS = [(1, "01", "a"), (2, "02", "a"), (3, "02", "b/c d=%")]


def create_df(spark, data):
    return create_literal_df(spark, data, SCHEMA)


@pytest.fixture
def table(spark, lake):
    partitioned_table = PartitionedTable(
        spark, f"{lake.root}/table", SCHEMA, ("month", "feed")
    )
    partitioned_table.store(create_df(spark, STORED_ROWS))
    return partitioned_table


def test_period_range_spans_years_and_parse_rejects_unpadded_month():
    periods = Period.parse("2025-11").through(Period("2026", "01"))
    assert list(map(str, periods)) == ["2025-11", "2025-12", "2026-01"]
    with pytest.raises(ValueError):
        Period.parse("2026-2")


def test_partition_values_preserve_leading_zeros_and_special_characters(table):
    assert table.partitions() == {row[1:] for row in STORED_ROWS}
    assert_rows(table.read([STORED_ROWS[2][1:]]), STORED_ROWS[2:])


def test_replace_month_clears_subpartitions_without_new_rows(spark, table):
    january_files = table.read([("01",)]).inputFiles()
    table.replace([("02",)], create_df(spark, [(9, "02", "a")]))
    assert_rows(table.read(), [(1, "01", "a"), (9, "02", "a")])
    assert table.read([("01",)]).inputFiles() == january_files


def test_replace_preserves_existing_rows_on_task_failure(spark, table):
    failing_df = create_df(spark, STORED_ROWS).withColumn(
        "value", F.raise_error("made up").cast("bigint")
    )
    with pytest.raises(Exception, match="made up"):
        table.replace([("02",)], failing_df)
    assert_rows(table.read(), STORED_ROWS)


def test_task_retries_do_not_duplicate_rows_or_counts(table):
    table.rewrite([("02",)], fail_first_task_attempt(table.read([("02",)])))
    materialized_df, metrics = storage.materialize_with_metrics(
        fail_first_task_attempt(table.read())
    )
    assert_rows(materialized_df, STORED_ROWS)
    assert metrics["count"] == len(STORED_ROWS)


def test_recover_completes_rewrite_after_original_files_are_deleted(table):
    with inject_failure(PartitionedTable, "_overwrite"), pytest.raises(InjectedFailure):
        table.rewrite([("02",)], table.read([("02",)]).filter("value = 2"))
    table.no_rows().write.mode("overwrite").parquet(table.folder(("02", "a")))
    table.recover()
    assert_rows(table.read(), STORED_ROWS[:2])


def test_append_ignores_uncommitted_files_from_failed_job(spark, table):
    uncommitted_path = f"{table.path}/_temporary/0/task_202601010000_0001_m_000000"
    create_df(spark, [(7, "01", "a")]).write.partitionBy("month", "feed").parquet(
        uncommitted_path
    )
    table.append(create_df(spark, [(7, "01", "a")]))
    assert_rows(table.read(), [*STORED_ROWS, (7, "01", "a")])


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(create_df(spark, STORED_ROWS))
    table.compact([("02",)])
    assert_rows(table.read(), STORED_ROWS * 2)
    assert [len(table.read([row[1:]]).inputFiles()) for row in STORED_ROWS] == [2, 1, 1]


def test_compaction_builds_sorted_runs_before_final_shuffle(spark, table, capsys):
    unsorted_df = spark.range(0, 1000, 1, 4).selectExpr("id * 7 % 1000 AS value")
    table.append(unsorted_df.withColumns({"month": F.lit("03"), "feed": F.lit("a")}))
    spy = mock.patch.object(
        PartitionedTable, "rewrite", autospec=True, side_effect=PartitionedTable.rewrite
    )
    with spy as mock_rewrite:
        table.compact([("03",)], order=["value"])

    mock_rewrite.call_args.args[2].explain()
    write_stage_plan, _, upstream_plan = capsys.readouterr().out.partition("Exchange")
    assert "Sort" not in write_stage_plan
    assert "Sort" in upstream_plan
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1

    [file] = Path(table.folder(("03", "a"))).glob("part-*")
    stored_values = pq.ParquetFile(file).read()["value"].to_pylist()
    assert sorted(stored_values) == list(range(1000))
    run_boundary_count = sum(
        next_value != value + 1 for value, next_value in pairwise(stored_values)
    )
    assert run_boundary_count < spark.sparkContext.defaultParallelism


def test_catalog_registers_new_partitions_and_logs_missing_ones(
    spark, lake, table, caplog
):
    table_name = lake.table("stored")
    catalog.create_database(spark, lake.database, lake.gold)
    assert catalog.register(table, table_name) == (table.partitions(), set())
    assert catalog.register(table, table_name) == (set(), set())

    updated_rows = [*STORED_ROWS[1:], (4, "03", "a")]
    create_df(spark, updated_rows).write.parquet(
        table.path, "overwrite", ["month", "feed"]
    )
    assert catalog.register(table, table_name) == ({("03", "a")}, {("01", "a")})
    assert "01/a has vanished" in caplog.text
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 4
    assert_rows(spark.table(table_name), updated_rows)


def test_create_table_rejects_name_registered_at_another_location(spark, lake, table):
    catalog.create_database(spark, lake.database, lake.gold)
    catalog.register(table, lake.table("stored"))
    with pytest.raises(ValueError, match="already names"):
        catalog.create_table(spark, lake.table("stored"), f"{lake.root}/other", SCHEMA)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, metrics = storage.materialize_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert metrics == {"count": 10, "total": 45}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(cluster_session)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "02",
        'say "x", y',
        "a\nb",
        "a\r\nb",
        "\\",
        "#",
        "é",
        "null",
        ",\0",
    ]
    schema = schema_of(text=STRING, number=BIGINT)
    data = [(text, number) for number, text in enumerate(texts)]
    csv_files.write_csv(create_literal_df(spark, data, schema), str(tmp_path))
    assert_rows(csv_files.read_csv(spark, str(tmp_path), schema), data)


def test_zone_file_quotes_strings_and_leaves_nulls_empty(spark, lake):
    zones_df = rows.zones(
        spark, [{"locationid": 1, "borough": "", "zone": 'a "b"\r\nc'}]
    )
    zones.write_zones(zones_df, lake.bronze)
    [file] = Path(zones.zone_file_path(lake.bronze)).glob("part-*")
    assert (
        file.read_bytes()
        == b'LocationID,Borough,Zone,service_zone\n1,"","a ""b""\r\nc",\n'
    )
    assert_rows(zones.read_zones(spark, lake.bronze), zones_df.collect())


def test_external_zone_file_is_parsed_and_duplicate_ids_are_rejected(spark, tmp_path):
    file = tmp_path / "zones.csv"
    header = b'"LocationID","Borough","Zone","service_zone"'
    file.write_bytes(header + b'\r\n1,"a","b","c"\r\n1,d,e,f\r\n')
    zones_df = zones.read_zone_file(spark, str(file))
    assert_rows(zones_df, [(1, "a", "b", "c"), (1, "d", "e", "f")])
    with pytest.raises(ValueError, match="repeats the id 1"):
        zones.require_unique_ids(zones_df)
