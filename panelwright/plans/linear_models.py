"""Jobs that fit logistic regression and lasso models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    lit,
    map_from_arrays,
    ntile,
    posexplode,
)

from panelwright.models.lasso import NUM_FOLDS, Lasso, fit_lassos
from panelwright.models.logistic import TierLogistic
from panelwright.operators.partitioning import partition_for_compute
from panelwright.operators.splits import (
    is_in_split,
    with_contiguous_folds,
    with_holdout,
)
from panelwright.operators.tiers import PREDICTION_COLUMNS
from panelwright.plans.feature_tables import hiring_model_panel
from panelwright.plans.subjects import (
    HIRING,
    HIRING_BASE,
    HIRING_HEADLINE,
    INVESTING,
    PROJECT_BASE,
)
from panelwright.session import create_small_dataframe
from panelwright.sources.outputs import JobOutput
from panelwright.sources.tables import PANEL_KEY, read_table

TEST_SHARE = 0.2

# Minimum number of complete rows required for a per-area lasso.
MIN_AREA_ROWS = 30


def fit_hiring_logistic(panel: DataFrame) -> TierLogistic:
    """Fit a logistic regression for productivity growth tiers on all complete rows of the base hiring panel."""
    return TierLogistic(HIRING_BASE).fit(HIRING_BASE.tiered_complete_rows(panel))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient of each scaled hiring feature for each productivity growth tier."""
    return fit_hiring_logistic(read_table(spark, data_dir, "hiring_base")).coefficients(
        spark
    )


def hiring_tier_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict productivity growth tiers from 15 scaled hiring features, and report test accuracy and coefficients."""
    panel = hiring_model_panel(spark, data_dir, HIRING)
    split_df = with_holdout(
        HIRING.tiered_complete_rows(panel), PANEL_KEY, TEST_SHARE, "tier", HIRING.seed
    )
    model = TierLogistic(HIRING).fit(split_df.where(is_in_split("train")))
    predictions = model.score(split_df).select(
        *PANEL_KEY, "tier", "split", *PREDICTION_COLUMNS
    )
    with JobOutput(spark, "hiring_tier_logistic", out_dir) as output:
        output.report(
            "test_accuracy", model.measure(predictions.where(is_in_split("test")))
        )
        output.report("coefficients", model.coefficients(spark))
    return predictions


def lasso_driver_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among four predictors of productivity growth with a cross-validated lasso, and compute its test R^2."""
    df = HIRING_HEADLINE.complete_rows(
        hiring_model_panel(spark, data_dir, HIRING_HEADLINE)
    )
    df = with_holdout(df, PANEL_KEY, TEST_SHARE, seed=HIRING_HEADLINE.seed)
    lasso = Lasso(HIRING_HEADLINE).fit(df.where(is_in_split("train")))
    test_rows, test_r2 = lasso.measure(
        lasso.score(df.where(is_in_split("test")))
    ).first()
    summary = lasso.result and (
        lasso.result["alpha"],
        lasso.result["intercept"],
        test_r2,
        lasso.train_rows,
        test_rows,
    )
    return create_small_dataframe(
        spark,
        [
            (feature, coefficient, *summary)
            for feature, coefficient in lasso.coefficients().items()
        ],
        "feature string, coefficient double, alpha double, intercept double, test_r2 double, "
        "train_rows long, test_rows long",
    )


def lasso_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated MSE of the telecom output lasso at each of 100 alphas on the regularization path."""
    df = with_contiguous_folds(
        INVESTING.complete_rows(read_table(spark, data_dir, "investing_base")),
        INVESTING.keys,
    )
    path = arrays_zip(col("alphas").alias("alpha"), "mean_mse", "std_mse")
    path_df = fit_lassos(df, INVESTING.features, INVESTING.target).select(
        posexplode(path).alias("step", "point")
    )
    return path_df.select("step", "point.*")


def lasso_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one cross-validated lasso for business sentiment per area and return its coefficients."""
    spec = PROJECT_BASE
    df = partition_for_compute(
        spec.complete_rows(read_table(spark, data_dir, "project_base")), *spec.keys
    )
    folds_df = df.withColumn(
        "fold", ntile(NUM_FOLDS).over(Window.partitionBy(*spec.keys).orderBy(spec.day))
    )
    feature_coefficients = explode(
        map_from_arrays(lit(list(spec.features)), "coefficients")
    )
    return (
        fit_lassos(folds_df, spec.features, spec.target, spec.keys)
        .where(col("row_count") >= MIN_AREA_ROWS)
        .select("*", feature_coefficients.alias("feature", "coefficient"))
        .select(
            *spec.keys,
            "feature",
            "row_count",
            "cv_mse",
            "alpha",
            "intercept",
            "coefficient",
        )
    )
