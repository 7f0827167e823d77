"""Export the saved reports as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import union_all
from farelake.operators.reports import REPORTS
from farelake.periods import Period
from farelake.session import map_concurrently
from farelake.sources.csv_files import read_csv, read_header, write_csv


def export_reports(
    spark: SparkSession, database: str, period: Period, output_dir: str
) -> DataFrame:
    """Run every report on the marts in `database`, overwriting `<output_dir>/<report>`.

    Returns row_count, column_count and total_trips per report, read back from the exported files.
    """

    def export_report(name: str) -> DataFrame:
        report_dir = f"{output_dir}/{name}"
        report = REPORTS[name]
        report_df = report.run(spark.table(f"{database}.{report.mart}"), period)
        write_csv(report_df, report_dir)
        return read_csv(spark, report_dir, report_df.schema).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(len(read_header(spark, report_dir))).alias("column_count"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        )

    return union_all(
        map_concurrently(spark, export_report, REPORTS, width=len(REPORTS))
    )
