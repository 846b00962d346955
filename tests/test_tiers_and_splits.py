"""Tests for quantiles, tiers, holdout splits, cross-validation folds and feature scaling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from panelwright.operators import splits
from panelwright.operators.quantiles import exact_quantiles
from panelwright.operators.scaling import Scaler
from panelwright.operators.tiers import (
    TierLevels,
    apply_cuts,
    compute_tier_cuts,
    with_tiers,
)
from panelwright.plans.tiers import approx_tier_cuts
from panelwright.session import materialize, create_small_dataframe
from tests.support import INF, NAN, assert_rows_equal, parametrize_runs, month, run_sql

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "low": 0.3,
    "middle": 0.5,
    "high": 0.85,
    "highest": 1.0,
}


@pytest.mark.parametrize("max_group_values", [10, 1000, 100_000])
def test_exact_quantiles_match_numpy_for_any_group_size_limit(spark, max_group_values):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_cauchy(20_001),
        "a third equal": np.r_[rng.normal(size=8000), np.zeros(4000)],
        "two values": np.repeat([-1e300, 1e300], 1500),
        "constant": np.full(2000, 0.1),
        None: rng.integers(20, size=5000) / 10,
        "small": np.array([1.0, 4.0]),
    }
    rows = [
        (key, float(value))
        for key, values in groups.items()
        for value in (*values, NAN, INF)
    ] + [("empty", None)]
    df = materialize(
        create_small_dataframe(spark, rows, "key string, x double").repartition(5)
    )
    expected = [
        (key, *np.quantile(values, list(QUANTILE_LEVELS.values())).tolist())
        for key, values in groups.items()
    ]
    actual_df = exact_quantiles(
        df, "x", QUANTILE_LEVELS, ["key"], max_group_values=max_group_values
    )
    assert_rows_equal(actual_df, [*expected, ("empty", *[None] * 5)], tolerance=1e-12)

    expected_global = np.quantile(
        np.concatenate(list(groups.values())), list(QUANTILE_LEVELS.values())
    ).tolist()
    assert_rows_equal(
        exact_quantiles(df, "x", QUANTILE_LEVELS, max_group_values=max_group_values),
        [expected_global],
        tolerance=1e-12,
    )


@parametrize_runs(approx_tier_cuts)
def test_approximate_cuts_are_within_rank_error(run):
    finite_values_sql = """
        SELECT series_name, list(obs_value) AS used FROM (SELECT DISTINCT * FROM observations)
        JOIN series_catalog USING (series_id) WHERE isfinite(obs_value) GROUP BY ALL
    """
    values_by_series = {
        row["series_name"]: np.array(row["used"])
        for row in run_sql(run.folder, finite_values_sql).to_pylist()
    }
    assert_rows_equal(
        run.result.select([0, 1]),
        [(name, len(values)) for name, values in values_by_series.items()],
    )
    for row in run.result.to_pylist():
        values = values_by_series[row["series_name"]]
        for cut_column, level in TierLevels().by_cut_column().items():
            assert (values < row[cut_column]).sum() <= (level + 0.001) * len(values) + 1
            assert (values <= row[cut_column]).sum() >= (level - 0.001) * len(
                values
            ) - 1


def test_tier_cuts_are_inclusive_and_missing_targets_have_no_tier_by_default(spark):
    df = create_small_dataframe(
        spark, enumerate([0.0, 1.0, 2.0, 3.0, 4.0, NAN, INF, None]), "id int, x double"
    )
    levels = TierLevels(0.75, 0.5, 0.25)
    assert_rows_equal(
        with_tiers(df, "x", levels=levels).select("id", "tier"),
        enumerate([*"CBASS", None, None, None]),
    )
    filled_df = apply_cuts(
        df, "x", compute_tier_cuts(df, "x", levels=levels), missing_tier="C"
    )
    assert_rows_equal(filled_df.select("id", "tier"), enumerate("CBASSCCC"))


def make_imbalanced_df(spark, row_count: int):
    """Return a DataFrame with a majority class, a minority class, a single-row class and null labels."""
    label = (
        when(col("id") == 0, "lone")
        .when(col("id") % 9 > 1, "large")
        .when(col("id") % 9 == 1, "small")
    )
    return spark.range(row_count).withColumn("label", label)


@pytest.mark.parametrize(
    ("count", "held"), [(0, 0), (1, 1), (10, 3), (11, 4), (200_000, 60_000)]
)
def test_holdouts_have_exact_sizes(spark, count, held):
    df = make_imbalanced_df(spark, count)
    assert splits.with_holdout(df, ["id"]).where("split = 'test'").count() == held
    by_class = splits.with_holdout(df, ["id"], stratify="label").groupBy("label")
    class_counts = by_class.agg(
        count_if(splits.is_in_split("test")), F.count("*")
    ).collect()
    assert sum(row[1] for row in class_counts) == held and all(
        abs(row[1] - row[2] * held / count) < 1 for row in class_counts
    )


def test_holdout_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    def collect_holdout(df, seed):
        return sorted(
            splits.with_holdout(df, ["id"], seed=seed).where("split = 'test'").collect()
        )

    assert (
        collect_holdout(spark.range(500), 42)
        == collect_holdout(spark.range(499, -1, -1, 3), 42)
        != collect_holdout(spark.range(500), 43)
    )


@pytest.mark.parametrize("count", [3, 23, 100_004])
def test_random_fold_sizes_differ_by_at_most_one_row(spark, count):
    folds_df = splits.with_random_folds(
        make_imbalanced_df(spark, count), ["id"], stratify="label"
    )
    sizes = np.array(
        folds_df.groupBy("label")
        .pivot("fold", [1, 2, 3, 4, 5])
        .count()
        .drop("label")
        .fillna(0)
        .collect()
    )
    assert (
        sizes.sum() == count
        and np.ptp(sizes, axis=1).max() <= 1
        and np.ptp(sizes.sum(axis=0)) <= 1
    )


def test_contiguous_folds_split_skewed_month(spark):
    month_start = when(col("id") < 10, lit(month(0))).otherwise(lit(month(1)))
    folds_df = splits.with_contiguous_folds(
        spark.range(120_003).withColumn("month_start", month_start), ["id"]
    )
    assert folds_df.where("row_no <> id + 1").isEmpty()
    assert_rows_equal(
        folds_df.groupBy("fold").agg(F.max("row_no")),
        enumerate([24_001, 48_002, 72_003, 96_003, 120_003], 1),
    )


def test_expanding_folds_are_empty_with_too_few_months(spark):
    five_months_df = create_small_dataframe(
        spark, [(month(n),) for n in range(5)], "month_start date"
    )
    assert splits.with_expanding_folds(five_months_df).isEmpty()


def test_scaler_handles_constant_feature_and_empty_training_set(spark):
    df = create_small_dataframe(
        spark, [(0.1, 1.0), (0.1, 3.0), (2.1, 7.0)], "a double, b double"
    )
    assert_rows_equal(
        Scaler.fit(df.where("b < 5"), ["a", "b"]).transform(df),
        [(0.0, -1.0), (0.0, 1.0), (2.0, 5.0)],
    )
    assert_rows_equal(
        Scaler.fit(df.limit(0), ["a", "b"]).transform(df), [(None, None)] * 3
    )
