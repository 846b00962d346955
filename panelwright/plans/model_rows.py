"""Jobs that prepare panel rows for modelling: class weights, train/test splits, folds, scaling and oversampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelwright.functions.draws import DEFAULT_SEED
from panelwright.operators import splits
from panelwright.operators.neighbours import nearest_neighbours
from panelwright.operators.oversample import generate_synthetic_rows
from panelwright.operators.scaling import Scaler
from panelwright.operators.tiers import with_class_weights, with_one_hot_columns
from panelwright.plans.subjects import (
    FIRST_TEST_MONTH,
    HIRING_BASE,
    INVESTING,
    PROJECT_BASE,
)
from panelwright.sources.tables import PANEL_KEY, read_table

_NEIGHBOUR_KEY = ("neighbour_area_id", "neighbour_month")


def _load_hiring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return HIRING_BASE.tiered_complete_rows(
        read_table(spark, data_dir, "hiring_base")
    ).select(*PANEL_KEY, "tier")


def _load_investing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return INVESTING.complete_rows(read_table(spark, data_dir, "investing_base"))


def _load_project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return PROJECT_BASE.tiered_complete_rows(
        read_table(spark, data_dir, "project_base")
    )


def weighted_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete hiring rows with their tier, one-hot tier columns and balanced class weights."""
    return with_class_weights(with_one_hot_columns(_load_hiring_rows(spark, data_dir)))


def split_random(
    spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the complete investing rows into reproducible train and test sets with an exact test fraction."""
    return splits.with_holdout(
        _load_investing_rows(spark, data_dir).select(*PANEL_KEY),
        PANEL_KEY,
        share,
        seed=seed,
    )


def split_stratified(
    spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the complete hiring rows into train and test sets, stratified by tier."""
    return splits.with_holdout(
        _load_hiring_rows(spark, data_dir), PANEL_KEY, share, "tier", seed
    )


def standardize_features(
    spark: SparkSession, data_dir: str, learn_before: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Convert the complete investing rows' features to z-scores, fitting only on months before ``learn_before``."""
    split = (
        when(col("month_start") < learn_before, "train")
        .otherwise("test")
        .alias("split")
    )
    df = _load_investing_rows(spark, data_dir).select(
        *PANEL_KEY, split, *INVESTING.features
    )
    return Scaler.fit(
        df.where(col("month_start") < learn_before), INVESTING.features
    ).transform(df)


def contiguous_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign the complete investing rows to contiguous, time-ordered folds of nearly equal size."""
    df = _load_investing_rows(spark, data_dir).select(*PANEL_KEY)
    return splits.with_contiguous_folds(df, INVESTING.keys, folds=folds)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the complete hiring rows to random folds, stratified by tier."""
    return splits.with_random_folds(
        _load_hiring_rows(spark, data_dir), PANEL_KEY, folds, "tier", seed
    )


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign investing rows to walk-forward folds that train on all earlier months and test on the next block."""
    df = read_table(spark, data_dir, "investing_base")
    return splits.with_expanding_folds(df, folds=folds).select(
        "fold", *PANEL_KEY, "split"
    )


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Generate synthetic project rows with SMOTE to balance the tiers, each with the keys of its two source rows."""
    df = _load_project_rows(spark, data_dir)
    synthetic_df = generate_synthetic_rows(
        df, PANEL_KEY, PROJECT_BASE.features, seed=seed, exact=exact_neighbours
    )
    return synthetic_df.withColumnsRenamed(
        {
            "area_id": "base_area_id",
            "month_start": "base_month",
            "neighbour_month_start": "neighbour_month",
        }
    )


def approx_tier_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    slack: float = 0.0,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Find each complete project row's nearest neighbours within its tier, across all areas, for oversampling.

    The search is exact when that is cheap enough or ``exact_neighbours`` is set, and otherwise approximate with 95%
    recall. ``slack`` is a relative distance tolerance: neighbours may be farther than the true ones by that fraction.
    """
    df = _load_project_rows(spark, data_dir)
    pairs = nearest_neighbours(
        df,
        PANEL_KEY,
        PROJECT_BASE.features,
        "tier",
        count,
        slack,
        exact=exact_neighbours,
    )
    return pairs.withColumnRenamed("neighbour_month_start", "neighbour_month").select(
        *PANEL_KEY, "tier", "neighbour_rank", *_NEIGHBOUR_KEY, "distance"
    )
