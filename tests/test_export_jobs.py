"""Test the export file jobs against plain Python references, using sample tables and edge-case files."""

import csv
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pytest import approx

from panelwright.plans import exports, incremental, panels
from panelwright.sources.csv_files import read_csv
from panelwright.sources.outputs import JobOutput
from panelwright.streaming.loans import stream_loan_ingest
from tests import plain_exports, plain_series
from tests.odd_tables import SCHEMAS
from tests.plain_series import pandas_to_rows
from tests.support import (
    EXPORT_FILES_SCHEMA,
    as_tuples,
    assert_rows_equal,
    make_export_file_row,
    parametrize_runs,
    month,
    read_records,
    write_table,
)

PER_FILE_JOBS = [
    exports.survey_index_first,
    exports.survey_index_second,
    exports.survey_categories,
    exports.capital_formation,
    exports.working_age_population,
    exports.productivity_quarterly,
    exports.unemployment_monthly,
    exports.wage_history,
    exports.price_growth,
    exports.exchange_rate_yearly,
    exports.loan_rate_monthly,
    exports.trade_totals,
    exports.sector_gdp,
    exports.equipment_investment,
    exports.software_spending,
    exports.power_profile,
    exports.export_file_audit,
    exports.melt_exports,
]


@parametrize_runs(*PER_FILE_JOBS)
def test_extraction(run):
    expected = list(
        getattr(plain_exports, run.name)(read_records(run.folder, "export_files"))
    )
    assert expected
    assert_rows_equal(run.result, expected)


@parametrize_runs(panels.manifest_load_report)
def test_manifest_load_report(run):
    entries = plain_exports.manifest_entries(
        read_records(run.folder, "load_manifest"),
        read_records(run.folder, "series_files"),
    )
    expected = [
        (
            *[
                entry[name]
                for name in (
                    "entry_id",
                    "area_id",
                    "series_name",
                    "status",
                    "data_rows",
                )
            ],
            None if entry["points"] is None else len(entry["points"]),
        )
        for entry in entries
    ]
    assert_rows_equal(run.result, expected)


@parametrize_runs(panels.hiring_panel, panels.manifest_panel)
def test_backcast_panel(run):
    rows = as_tuples(run.result)
    assert_rows_equal(
        [row[:-1] for row in rows], getattr(plain_series, run.name)(run.folder)
    )
    for *_, fill_method, known_value, panel_value in rows:
        assert (
            math.isfinite(panel_value)
            if fill_method == "backcast"
            else panel_value == known_value
        )


@parametrize_runs(panels.hiring_panel, panels.manifest_panel, on=["tables"])
def test_backcast_uses_autoregression_for_long_series_and_noisy_trend_otherwise(run):
    for _, series in run.frame.sort_values("month_start").groupby(
        ["area_id", "series_name"]
    ):
        observed = series["known_value"].dropna().to_numpy()
        backcast = series.query("fill_method == 'backcast'")
        if ar_backcast := plain_series.autoregressive_backcast(observed, len(backcast)):
            assert list(backcast["panel_value"]) == approx(
                ar_backcast, rel=1e-6, abs=1e-6
            )
        elif len(backcast) and len(observed) > 1:
            trend = observed[0] - plain_series.initial_slope(observed) * np.arange(
                len(backcast), 0, -1
            )
            assert (
                np.abs(backcast["panel_value"] - trend).max()
                <= 6 * observed.std(ddof=1) + 1e-6
            )


def test_backcast_switches_to_autoregression_at_25_observed_months(spark, tmp_path):
    wages = np.random.default_rng(0).normal(100, 5, 25).tolist()
    base_rows = [
        (size, month(71 - i), *[None] * 4, wages[i], None)
        for size in (24, 25)
        for i in range(size)
    ]
    write_table(spark, tmp_path, "export_files", [], EXPORT_FILES_SCHEMA)
    panel = panels.hiring_panel(
        spark,
        write_table(spark, tmp_path, "hiring_base", base_rows, SCHEMAS["hiring_base"]),
    )
    backcast = (
        panel.where("fill_method = 'backcast'").toPandas().sort_values("month_start")
    )
    trend_values, ar_values = (
        backcast.loc[backcast["area_id"] == size, "panel_value"] for size in (24, 25)
    )
    observed = np.array(wages[::-1])
    assert list(ar_values) == approx(
        plain_series.autoregressive_backcast(observed, 372 - 25)
    )
    noise = trend_values - (
        observed[1]
        - plain_series.initial_slope(observed[1:]) * np.arange(372 - 24, 0, -1)
    )
    assert [noise.mean(), noise.std()] == approx([0, observed[1:].std(ddof=1)], abs=0.8)


@parametrize_runs(stream_loan_ingest)
def test_loan_stream(run):
    assert_rows_equal(
        run.result,
        plain_exports.latest_loan_rates(read_records(run.folder, "export_files")),
    )


@parametrize_runs(incremental.merge_equipment_releases)
def test_merged_equipment_releases(run):
    assert_rows_equal(
        run.result,
        plain_exports.merged_equipment_releases(
            read_records(run.folder, "export_files")
        ),
    )


def test_files_yielding_no_rows_are_reported_with_rejection_reason(
    spark, odd_tables, tmp_path, caplog
):
    exports.loan_rate_monthly(spark, odd_tables, tmp_path)
    report_path = f"{tmp_path}/loan_rate_monthly/rejected_files"
    reasons = [row["reason"] for row in read_csv(spark, report_path).collect()]
    assert sorted(reasons) == [
        *["missing_column"] * 3,
        "no_matching_row",
        "no_usable_value",
        *["unreadable"] * 3,
    ]
    assert report_path in caplog.text


def test_series_output_has_header_is_sorted_and_overwrites_previous_run(
    spark, tables, tiny_tables, tmp_path
):
    exports.capital_formation(spark, tables, tmp_path)
    result = exports.capital_formation(spark, tiny_tables, tmp_path)
    written_keys = []
    for part_file in (tmp_path / "capital_formation" / "series").glob("*.csv"):
        header, *lines = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
        sort_keys = [(int(line[0]), int(line[2])) for line in lines]
        assert header == result.columns and sort_keys == sorted(sort_keys)
        written_keys += sort_keys
    assert_rows_equal(written_keys, result.select("file_id", "stat_year"))


def test_survey_index_first_reports_fallback_files_and_summary_stats(spark, tmp_path):
    files = [
        make_export_file_row(1, "survey", "x,2020.01,2020.02\n수출,1,3\n고용,50,50\n"),
        make_export_file_row(2, "survey", "x,2020.01\n고용,7\n"),
    ]
    exports.survey_index_first(
        spark,
        write_table(spark, tmp_path, "export_files", files, EXPORT_FILES_SCHEMA),
        tmp_path,
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/survey_index_first/fallback_files"), [("2", "1")]
    )
    summary = (
        read_csv(spark, f"{tmp_path}/survey_index_first/summary")
        .where("file_id = 1")
        .first()
    )
    assert tuple(summary)[2:] == (
        "2",
        "2020-01-01",
        "2020-02-01",
        "2.0",
        "1.0",
        "3.0",
        str(math.sqrt(2)),
    )


def test_melt_exports_reads_all_columns_of_very_wide_file(spark, tmp_path):
    num_columns = 30_000
    content = (
        "계정항목별"
        + ",2020.01" * num_columns
        + "\n기업대출,"
        + ",".join(map(str, range(num_columns)))
    )
    folder = write_table(
        spark,
        tmp_path,
        "export_files",
        [make_export_file_row(1, "loans", content)],
        EXPORT_FILES_SCHEMA,
    )
    cells = exports.melt_exports(spark, folder).select("occurrence", "cell_value")
    assert_rows_equal(cells, [(i, float(i)) for i in range(num_columns)])


def test_sector_gdp_writes_every_stage_idempotently(spark, odd_tables, tmp_path):
    for _ in range(2):
        exports.sector_gdp(spark, odd_tables, tmp_path)
    counts = [
        spark.read.parquet(f"{tmp_path}/sector_gdp/{stage}").count()
        for stage in ("loaded", "filtered")
    ]
    assert (
        counts == [2, 1]
        and read_csv(spark, f"{tmp_path}/sector_gdp/long_form").count() == 4
    )


@parametrize_runs(exports.software_spending, on=["odd_tables"])
def test_software_long_form_preserves_dash_placeholders(run):
    assert sorted(run.report("long_form")["amount"]) == ["-", "2", "3", "5"]


@parametrize_runs(exports.export_file_audit)
def test_audit_quarantines_invalid_files_with_full_content(run):
    bytes_by_file_id = {
        file["file_id"]: file["file_bytes"]
        for file in read_records(run.folder, "export_files")
    }
    expected = [
        (row["file_id"], row["status"], bytes_by_file_id[row["file_id"]])
        for row in run.result.to_pylist()
    ]
    quarantined = pq.read_table(
        run.outputs / "quarantine", columns=["file_id", "status", "file_bytes"]
    )
    assert_rows_equal(quarantined, [row for row in expected if row[1] != "ok"])


@parametrize_runs(panels.hiring_panel, on=["odd_tables"])
def test_panel_is_written_with_one_column_per_series(run):
    long_df = run.frame.astype({"month_start": str})
    wide_df = run.report("panel")
    assert list(wide_df.columns) == [
        "area_id",
        "month_start",
        *sorted(set(long_df["series_name"])),
    ]
    assert_rows_equal(
        pandas_to_rows(wide_df[["area_id", "month_start", "total_wage"]]),
        pandas_to_rows(
            long_df.query("series_name == 'total_wage'")[
                ["area_id", "month_start", "panel_value"]
            ]
        ),
    )
    missing_series = [
        (area, name) for area in (3, 4) for name in ("bsi_composite", "gfcf_ict_real")
    ]
    assert_rows_equal(
        pandas_to_rows(run.report("areas_lacking_series")), missing_series
    )
    assert list(run.report("shape").iloc[0]) == [3 * 372, 2 + 7, 9 * 372, True]


@parametrize_runs(
    panels.manifest_panel, panels.investing_panel, panels.hiring_sources_panel
)
def test_reported_shape_and_null_counts_match_written_panel(run):
    wide_df = run.report("panel")
    null_counts = wide_df.isna().sum()[2:]
    assert list(run.report("shape").iloc[0]) == [
        *wide_df.shape,
        null_counts.sum(),
        null_counts.any(),
    ]
    assert sorted(run.report("missing_cells")["missing_cells"]) == sorted(null_counts)
    assert null_counts.any() or run.name != "manifest_panel"
    assert wide_df.iloc[:, 2:].sum().to_numpy() == approx(
        run.frame.groupby("series_name")["panel_value"].sum().to_numpy()
    )


def test_panel_with_thousands_of_series_is_written_in_wide_format(spark, tmp_path):
    columns = [
        "id % 3 AS area_id",
        "date'2020-01-01' AS period_start",
        "double(id) AS value",
    ]
    series = spark.range(12_000).selectExpr(
        *columns, """format_string('"s",%05d', id) AS series_name"""
    )
    with JobOutput(spark, "wide", tmp_path) as output:
        panels.publish_panel(output, series)
    wide_df = pd.concat(map(pd.read_csv, tmp_path.glob("wide/panel/part-*"))).set_index(
        ["area_id", "month_start"]
    )
    assert list(wide_df.columns) == [f'"s",{i:05}' for i in range(12_000)]
    assert (
        list(wide_df.sum()) == list(range(12_000))
        and list(wide_df.count(axis=1)) == [4000] * 3
    )


@parametrize_runs(exports.wage_history, on=["tables"])
def test_wage_history_output_is_sorted_by_area_and_month(run):
    part_dfs = [
        pd.read_csv(part_file) for part_file in run.outputs.glob("series/part-*")
    ]
    assert sum(map(len, part_dfs)) == len(run.result)
    assert all(
        df.set_index(
            ["area_id", "stat_year", "stat_month"]
        ).index.is_monotonic_increasing
        for df in part_dfs
    )


@parametrize_runs(panels.manifest_panel, on=["odd_tables"])
def test_colliding_and_special_character_series_names_get_distinct_columns(run):
    assert list(run.report("panel").columns[2:]) == [
        "First",
        "a.b `c`",
        "area_id_series",
        "first",
        "undated",
    ]
    assert sorted(run.report("skipped_entries")["entry_id"]) == [
        1,
        3,
        5,
        6,
        7,
        9,
        10,
        11,
        12,
    ]


@parametrize_runs(panels.investing_panel, on=["odd_tables"])
def test_areas_with_missing_dataset_files_are_reported(run):
    missing_datasets = ["trade", "exchange", "capital", "software", "gdp", "equipment"]
    assert_rows_equal(
        pandas_to_rows(run.report("areas_lacking_files")),
        [(2, dataset) for dataset in missing_datasets],
    )


def test_panel_without_series_logs_error_and_is_not_written(spark, tmp_path, caplog):
    folder = write_table(
        spark,
        tmp_path,
        "export_files",
        [make_export_file_row(1, "loans", None)],
        EXPORT_FILES_SCHEMA,
    )
    assert panels.investing_panel(spark, folder, tmp_path).isEmpty()
    assert not Path(tmp_path, "investing_panel", "panel").exists()
    assert "investing_panel: there is no series" in caplog.text
