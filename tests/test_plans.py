"""Tests for physical plan properties that affect scalability, small DataFrame operators and the CLI."""

import pytest
from pyspark.sql.functions import col, lag, lit

from panelwright import cli
from panelwright.indicators.investment import LoanRate
from panelwright.operators import partitioning
from panelwright.operators.reshape import melt, pivot_mean
from panelwright.operators.selection import filter_with_fallback
from panelwright.operators.timeline import Timeline
from panelwright.plans import (
    alignment,
    alignment_sql,
    evaluation,
    model_rows,
    series,
    text_tables,
    tiers,
    tiers_sql,
)
from panelwright.session import session_settings, create_small_dataframe
from panelwright.sources import exports
from panelwright.sources.tables import read_table
from panelwright.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (text_tables.melt_annual_sheet, 0),
        (text_tables.type_staged_cells, 0),
        (tiers.quantile_tiers, 0),
        (model_rows.split_stratified, 0),
        (model_rows.expanding_folds, 0),
        (evaluation.classification_report, 1),
        (series.moving_averages, 2),
        (series.interpolate_gaps, 2),
        (alignment.align_backcast, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(
    spark, tiny_tables, capsys, job, shuffles
):
    plan = physical_plan(job(spark, tiny_tables), capsys)
    assert plan.count("Exchange") == shuffles
    assert not any(
        node in plan
        for node in ("Python", "SinglePartition", "Cartesian", "NestedLoop")
    )


def test_dataset_filter_is_pushed_down_and_files_are_decoded_once(
    spark, tiny_tables, capsys
):
    files_df = read_table(spark, tiny_tables, "export_files")
    plan = physical_plan(LoanRate().extract(files_df), capsys)
    assert (
        "EqualTo(dataset,loans)" in plan
        and plan.count("x-windows-949") == 1
        and "Python" not in plan
    )
    assert "Exchange" not in physical_plan(
        exports.melt_sheets(exports.read_sheets(files_df)), capsys
    )


def test_head_and_tail_limits_are_applied_before_shuffle(spark, tiny_tables, capsys):
    assert (
        physical_plan(series.series_head_tail(spark, tiny_tables), capsys).count(
            "5, Partial"
        )
        == 2
    )


def test_large_summary_is_not_broadcast(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expect_broadcast in (
            (10, True),
            (partitioning.MAX_BROADCAST_ROWS + 1, False),
        ):
            joined_df = partitioning.with_summary(
                spark.range(5), spark.range(row_count).withColumn("x", lit(1)), ["id"]
            )
            assert ("Broadcast" in physical_plan(joined_df, capsys)) == expect_broadcast


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (tiers.nation_revenue_tiers, tiers_sql.NATION_REVENUE_TIERS),
        (tiers.series_growth_tiers, tiers_sql.SERIES_GROWTH_TIERS),
        (alignment.yearly_to_monthly, alignment_sql.YEARLY_TO_MONTHLY),
    ],
    ids=["revenue", "growth", "yearly"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_tables, monkeypatch, job, sql
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(job(spark, odd_tables).toArrow(), odd_tables, sql)


def test_collect_bounded_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 labels"):
        partitioning.collect_bounded(spark.range(4), "labels", limit=3)


def test_melt_and_pivot_round_trip_drops_all_null_rows_and_columns(spark):
    wide_df = create_small_dataframe(
        spark,
        [("a", 1.0, None), ("b", None, None)],
        "name string, `2020.01` double, `2020.10` double",
    )
    long_df = melt(wide_df, ["name"])
    assert long_df.count() == 4
    pivoted_df = pivot_mean(long_df, ["name"], "period_label", "value")
    assert pivoted_df.columns == ["name", "2020.01"]
    assert_rows_equal(pivoted_df, [("a", 1.0)])


def test_fallback_filter_applies_globally_without_keys(spark):
    for threshold, expected in ((3, [(4, False)]), (9, [(0, True), (1, True)])):
        assert_rows_equal(
            filter_with_fallback(
                spark.range(5), [], col("id") > threshold, col("id") < 2
            ),
            expected,
        )


def test_cli_runs_job_and_writes_result(spark, tiny_tables, tmp_path, capsys):
    cli.main(["r_squared", tiny_tables, "--out", str(tmp_path)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/r_squared/result"),
        evaluation.r_squared(spark, tiny_tables),
    )
    assert "row_count" in capsys.readouterr().out


def test_cli_reads_downloads_directory(spark, tmp_path, capsys):
    (tmp_path / "7.1.loans.csv").write_text(
        "계정항목별,2020.01\n기업대출 (연리%),3.25", encoding="cp949"
    )
    cli.main(["loan_rate_monthly", str(tmp_path), "--downloads"])
    assert "3.25" in capsys.readouterr().out


def test_split_series_filter_is_pushed_down(spark, tables, capsys):
    observations_df = read_table(spark, tables, "observations")
    timeline = Timeline(["series_id"], ["obs_date", "obs_id"]).split_large(
        observations_df, min_block_rows=1000
    )
    lagged_df = timeline.slide(
        observations_df,
        lambda window: {"before": lag("obs_value").over(window)},
        before=1,
    )
    assert "EqualTo(series_id,500001)" in physical_plan(lagged_df, capsys)
