"""General-purpose helpers for column expressions, sort orders and literal rows."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(expressions: dict[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if none of the columns is null."""
    return all_of(F.col(name).isNotNull() for name in names)


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(column(value)) < float("inf")


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.col(name).asc_nulls_last() for name in names]


def array_literal(value: list, data_type: DataType | str) -> Column:
    """Build one literal from a possibly nested list, avoiding `lit`'s Spark call per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def explode_literal_rows(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build a generator expression that emits a small set of literal rows for each input row."""
    return F.inline(
        array_literal([dict(zip(schema.names, row)) for row in rows], ArrayType(schema))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return spark.range(0, 1, 1, 1).select(explode_literal_rows(rows, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
