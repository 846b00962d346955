"""Z-score standardization using training set statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, stddev_pop, when

from panelwright.functions.columns import as_column


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation, fitted on ``row_count`` training rows.

    Spark ML's scaler uses the sample standard deviation and requires a vector column; this one keeps named columns.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]
    row_count: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit in a single pass. A constant feature gets a standard deviation of 1, so it scales to exactly 0."""

        def mean_and_stddev(value: Column) -> Column:
            is_constant = F.min(value) == F.max(value)
            return when(is_constant, array(F.min(value), lit(1.0))).otherwise(
                array(avg(value), stddev_pop(value))
            )

        row_count, *stats = train_df.agg(
            count("*"), *[mean_and_stddev(as_column(name)) for name in features]
        ).first()
        means, stddevs = zip(*stats)
        return cls(dict(zip(features, means)), dict(zip(features, stddevs)), row_count)

    def scaled(self, feature: str) -> Column:
        """Return the z-score of a feature, or null if the training set was empty."""
        mean, stddev = (
            lit(by_feature[feature]).cast("double")
            for by_feature in (self.means, self.deviations)
        )
        return (as_column(feature) - mean) / stddev

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns({feature: self.scaled(feature) for feature in self.means})
