"""Check that window features and gap filling match pandas, whether or not a series is split into blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id

from panelwright.operators import features, fill
from panelwright.operators.timeline import Timeline
from panelwright.session import create_small_dataframe
from tests.plain_series import pandas_to_rows
from tests.support import assert_rows_equal, physical_plan

ONE_SERIES = Timeline(["key"], ["step"])


@pytest.fixture(scope="module")
def feed() -> pd.DataFrame:
    """Return two long and two short series. One long series has a null key and is heavily skewed to one day."""
    rng = np.random.default_rng(1)
    keys = ["hot"] * 3000 + [None] * 1200 + ["short"] * 30 + ["single"]
    pdf = pd.DataFrame(
        {
            "key": keys,
            "day": rng.integers(50, size=len(keys)),
            "id": rng.permutation(len(keys)),
        }
    )
    pdf.loc[pdf["key"].isna() & (pdf["day"] > 2), "day"] = 7
    pdf = pdf.sort_values(["key", "day", "id"], ignore_index=True)
    pdf["x"] = np.where(
        rng.random(len(pdf)) < 0.03, np.nan, rng.integers(-2, 40, len(pdf))
    )
    pdf.loc[np.r_[0:300, 1000:1700, 2750:3000], "x"] = np.nan
    return pdf


@pytest.fixture(scope="module", params=["whole", "in blocks"])
def series(request, spark, feed):
    df = create_small_dataframe(
        spark,
        pandas_to_rows(feed.sample(frac=1, random_state=2)),
        "key string, day int, id int, x double",
    )
    timeline = Timeline(["key"], ["day", "id"]).split_large(
        df, 100 if request.param == "in blocks" else 10_000
    )
    assert (timeline.most_cuts > 10) == (request.param == "in blocks")
    return df, timeline


def reference_series_features(feed: pd.DataFrame, *transforms) -> list[tuple]:
    grouped = feed.groupby("key", dropna=False)["x"]
    return pandas_to_rows(
        pd.concat([feed, *[grouped.transform(func) for func in transforms]], axis=1)
    )


def test_sliding_window_features_match_pandas(series, feed):
    feature_specs = {
        "lag": features.lag("x", 6),
        "lead": features.lag("x", -2),
        "beyond_one_block": features.lag("x", 400),
        "mean": features.moving_average("x", 12),
        "deviation": features.volatility("x", 3),
        "change": features.change("x", 3),
    }
    expected = reference_series_features(
        feed,
        *[lambda x, periods=periods: x.shift(periods) for periods in (6, -2, 400)],
        lambda x: x.rolling(12).mean(),
        lambda x: x.rolling(3).apply(lambda window: window.std(ddof=1), raw=True),
        lambda x: x.diff(3),
    )
    assert_rows_equal(features.add_features(*series, feature_specs), expected)


def test_rate_of_change_forward_fills_and_is_null_for_zero_denominator(series, feed):
    expected = reference_series_features(
        feed, lambda x: (x.ffill() / x.ffill().shift(3).replace(0, np.nan) - 1) * 100
    )
    rates_df = features.add_rates_of_change(*series, "x", [3])
    assert rates_df.columns[-1] == "x_roc_3"
    assert_rows_equal(rates_df, expected)


def test_forward_and_backward_fill_cross_all_null_blocks(series, feed):
    df, timeline = series
    filled_df = timeline.carry(df, forward={"last": "x"}, backward={"next": "x"})
    assert_rows_equal(
        filled_df, reference_series_features(feed, pd.Series.ffill, pd.Series.bfill)
    )
    assert_rows_equal(
        fill.forward_fill(df, timeline, ["x"]), filled_df.drop("x", "next")
    )


def test_interpolation_matches_pandas(series, feed):
    expected = reference_series_features(
        feed, pd.Series.interpolate, lambda x: x.interpolate(limit_direction="both")
    )
    assert_rows_equal(
        fill.interpolate(*series, "x", forward="forward", both="both"), expected
    )


def test_splitting_bounds_window_partition_size(series):
    df, timeline = series
    numbered_df = timeline.slide(
        df, lambda window: {"place": row_number().over(window)}, before=0
    )
    assert (numbered_df.agg(F.max("place")).first()[0] < 400) == (
        timeline.cuts is not None
    )


def test_series_without_partition_keys_is_split(spark):
    df = spark.range(5000)
    timeline = Timeline([], ["id"]).split_large(df, 100)
    assert (
        timeline.most_cuts > 10
        and timeline.number(df, "place").where("place <> id + 1").isEmpty()
    )


def collect_derived_values(spark, values, transform) -> list:
    df = create_small_dataframe(
        spark,
        [(0, step, value) for step, value in enumerate(values)],
        "key int, step int, x double",
    )
    return [row[-1] for row in transform(df).orderBy("step").collect()]


def test_lag_and_moving_average_match_known_values(spark):
    rates = [11.14, 11.21, 11.11, 10.91, 11.1, 11.15, 10.85]
    assert collect_derived_values(
        spark, rates, lambda df: features.add_lags(df, ONE_SERIES, "x", [6])
    ) == [*[None] * 6, 11.14]
    capital = [10379.4, 11794.7, 11299.6, 10338.8, 16229.8, 21003.2, 22866.2]
    means = collect_derived_values(
        spark,
        capital,
        lambda df: features.add_moving_averages(df, ONE_SERIES, "x", [6]),
    )
    assert means[:5] == [None] * 5 and means[5:] == pytest.approx(
        [13507.583333333334, 15588.716666666667], rel=1e-12
    )


def test_outlier_does_not_affect_precision_after_leaving_window(spark):
    def compute_last_value(feature):
        values = [1.0, 1e15, 0.1, 0.1, 0.1]
        return collect_derived_values(
            spark,
            values,
            lambda df: features.add_features(df, ONE_SERIES, {"y": feature}),
        )[-1]

    assert compute_last_value(features.moving_average("x", 3)) == pytest.approx(
        0.1, rel=1e-15
    )
    assert compute_last_value(features.volatility("x", 3)) == 0


@pytest.mark.parametrize("hot_rows", [0, 4000])
def test_interpolating_large_input_uses_more_partitions_and_one_shuffle(
    spark, monkeypatch, capsys, hot_rows
):
    monkeypatch.setattr("panelwright.operators.timeline.MAX_TASK_ROWS", 400)
    key_expr = f"if(id < {hot_rows}, -1, id DIV 5) AS key"
    df = spark.range(12_000).selectExpr(
        key_expr, "id AS step", "if(id % 5 IN (0, 4), double(id), NULL) AS x"
    )
    filled_df = fill.interpolate(df, ONE_SERIES.split_large(df, 50), "x")
    assert physical_plan(filled_df, capsys).count("Exchange hashpartitioning") == 1
    actual_pdf = filled_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(actual_pdf) == 12_000 and (actual_pdf["x"] == actual_pdf["step"]).all()
    assert (
        actual_pdf["task"].nunique() == 30
        and actual_pdf["task"].value_counts().max() < 1000
    )
