"""Registry of named queries that run an operator, job, stream or model on the input tables.

A query is a function `(spark, data_dir)` that returns a DataFrame. Options such as periods and
dates are keyword arguments. Queries that write data use a new scratch lake under
`spark.checkpoint.dir`; to modify a real lake, use `farelake.jobs` or the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.plans import (
    analytics,
    audits,
    estimates,
    gold,
    loading,
    models,
    monitoring,
    network,
    reports,
    streams,
)

_PLAN_MODULES = (
    loading,
    gold,
    reports,
    audits,
    monitoring,
    analytics,
    streams,
    estimates,
    network,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
