"""Read and write CSV files with a header, preserving values across a round trip.

Spark's defaults trim outer spaces, escape quotes with backslashes and read an empty string as null.
Here quotes are doubled, a null is an empty field and an empty string is `""`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Empty fields are always read as null; with this sentinel as `nullValue`, `""` stays a string.
_UNUSED_NULL_MARKER = "\0null\0"


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `df` as CSV. Reading the files in name order preserves row order."""
    df.write.mode("overwrite").options(lineSep="\n", **_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = "\n"
) -> DataFrame:
    """Read a CSV file or folder, failing if a header or value does not match `schema`.

    Pass `line_end=None` to auto-detect line endings, e.g. for files written by other tools.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        lineSep=line_end,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns
