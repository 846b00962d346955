"""Summary statistics, missing-value counts and period averages for series and panels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
    when,
    year,
)
from pyspark.sql.types import NumericType

from panelwright.functions.columns import as_column
from panelwright.functions.numbers import finite_or_null
from panelwright.operators.quantiles import exact_quantiles


def summarize_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the count, date range, mean, min, max, sample standard deviation and exact quantiles of each series.

    Only finite values with a non-null date are included.
    """
    value = when(as_column(date_col).isNotNull(), finite_or_null(value_col))
    observation_date = when(value.isNotNull(), as_column(date_col))
    statistics = [
        count(value).alias("value_count"),
        F.min(observation_date).alias("first_date"),
        F.max(observation_date).alias("last_date"),
        avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        stddev_samp(value).alias("std_value"),
    ]
    if quantiles:
        return exact_quantiles(df, value, quantiles, keys, also=statistics)
    return df.groupBy(*keys).agg(*statistics)


def yearly_average(
    df: DataFrame, keys: Sequence[str], date_col: str = "month_start"
) -> DataFrame:
    """Average each numeric non-key column by ``keys`` and calendar year (``stat_year``)."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    means = [
        avg(as_column(name)).alias(name) for name in numeric_cols if name not in keys
    ]
    return df.groupBy(*keys, year(date_col).alias("stat_year")).agg(*means)


def count_missing(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count null, NaN and infinite values per group and column. Aggregates first, then unpivots the counts."""
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(as_column(name).isNull()).alias("null_count"),
            count_if(isnan(as_column(name))).alias("nan_count"),
            count_if(F.abs(as_column(name)) == math.inf).alias("infinite_count"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*column_counts).alias("_audits"))
        .select(*keys, inline("_audits"))
        .withColumn(
            "is_complete",
            col("null_count") + col("nan_count") + col("infinite_count") == 0,
        )
    )
