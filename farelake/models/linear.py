"""Linear models fitted with MLlib and scored as native column expressions.

Training trips with identical features are pre-aggregated into rows weighted by trip count. The
number of rows plateaus as the data grows, and the trips are scanned once. A model has a coefficient
per category value (zone, hour, etc.), and scoring needs no join or UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from farelake.functions.columns import array_literal, alias_columns
from farelake.session import cached

_CELLS_PER_TASK = 100_000


class Features(NamedTuple):
    """Categorical and numeric feature expressions by name. Only categorical ones may be null."""

    categories: dict[str, Column]
    numbers: dict[str, Column]

    def columns(self) -> list[Column]:
        """Return all features as aliased columns."""
        return alias_columns(self.categories | self.numbers)


class CategoryIndexer(NamedTuple):
    """Maps category values to indices: 0 for unseen values, then each `seen` value, then null."""

    seen: list
    kind: DataType

    @property
    def size(self) -> int:
        """The number of indices, including those for unseen values and null."""
        return len(self.seen) + 2

    def of(self, value: Column) -> Column:
        """Return the category index of `value`."""
        position = F.array_position(
            array_literal(self.seen, ArrayType(self.kind)), value
        )
        return F.coalesce(position, F.lit(self.size - 1)).cast("int")


def _assemble_features(
    df: DataFrame, indexers: dict[str, CategoryIndexer], numeric_cols: list[str]
) -> DataFrame:
    """Add the `features` vector. Setting cardinalities in metadata saves MLlib an extra pass."""

    def index_column(name: str) -> Column:
        nominal_attr = {"type": "nominal", "num_vals": indexers[name].size}
        return (
            indexers[name]
            .of(F.col(name))
            .alias(name, metadata={"ml_attr": nominal_attr})
        )

    indexed = df.select(*map(index_column, indexers), *numeric_cols, "label", "weight")
    encoded_cols = [f"{name}_encoded" for name in indexers]
    encoder = OneHotEncoder(
        inputCols=[*indexers], outputCols=encoded_cols, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*encoded_cols, *numeric_cols], outputCol="features"
    )
    return assembler.transform(encoder.fit(indexed).transform(indexed))


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and coefficients in feature order."""

    features: Features
    slots: dict[str, CategoryIndexer]
    intercept: float
    weights: list[float]

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        total, offset = F.lit(self.intercept), 0
        for name, indexer in self.slots.items():
            weights = array_literal(
                self.weights[offset : offset + indexer.size], "array<double>"
            )
            total += F.get(weights, indexer.of(self.features.categories[name]))
            offset += indexer.size
        for weight, feature in zip(
            self.weights[offset:], self.features.numbers.values()
        ):
            total += weight * feature
        return total


def _fit(
    training_df: DataFrame,
    features: Features,
    estimator_factory: Callable[..., Estimator],
    prior_trips: float,
    default: float,
) -> LinearModel:
    with cached(training_df):
        distinct_values = alias_columns(
            {name: F.sort_array(F.collect_set(name)) for name in features.categories}
        )
        counts = F.count("*").alias("cells"), F.sum("weight").alias("trips")
        stats = training_df.agg(*counts, *distinct_values).first()
        if not stats.cells:
            return LinearModel(features, {}, default, [])
        data_types = {
            name: training_df.schema[name].dataType for name in features.categories
        }
        indexers = {
            name: CategoryIndexer(stats[name], data_type)
            for name, data_type in data_types.items()
        }
        # Every task returns partial sums for all coefficients on each pass, so use few partitions.
        parallelism = training_df.sparkSession.sparkContext.defaultParallelism
        coalesced = training_df.coalesce(
            min(stats.cells // _CELLS_PER_TASK + 1, parallelism)
        )
        reg_param = prior_trips / stats.trips
        estimator = estimator_factory(
            weightCol="weight", regParam=reg_param, standardization=False
        )
        model = estimator.fit(
            _assemble_features(coalesced, indexers, [*features.numbers])
        )
    return LinearModel(
        features, indexers, model.intercept, model.coefficients.toArray().tolist()
    )


def fit_mean(
    trips: DataFrame,
    features: Features,
    label: Column,
    prior_trips: float,
    default: float,
) -> LinearModel:
    """Fit a ridge regression with a penalty equivalent to `prior_trips` pseudo-observations.

    The penalty shrinks rare locations toward the mean. With no trips, every score is `default`.
    """
    aggregates = F.count("*").alias("weight"), F.avg(label).alias("label")
    training_df = trips.groupBy(features.columns()).agg(*aggregates)
    return _fit(
        training_df,
        features,
        partial(LinearRegression, solver="normal"),
        prior_trips,
        default,
    )


def fit_log_odds(
    trips: DataFrame, features: Features, label: Column, prior_trips: float
) -> LinearModel:
    """Fit a logistic regression, regularized like `fit_mean`. With no trips, the log-odds are 0."""
    group_cols = *features.columns(), label.cast("double").alias("label")
    training_df = trips.groupBy(*group_cols).agg(F.count("*").alias("weight"))
    estimator_factory = partial(
        LogisticRegression, family="binomial", maxIter=150, tol=1e-5
    )
    return _fit(training_df, features, estimator_factory, prior_trips, default=0.0)
