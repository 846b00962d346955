"""Jobs that convert the downloaded wide-format exports (``export_files``) to long-format series, one per indicator.

Rows keep their source ``file_id`` and ``area_id``; older releases and duplicate downloads are not merged here.
Each extraction writes its result to ``series`` and lists the files that produced no rows in ``rejected_files``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelwright.indicators import business_survey, investment, labour
from panelwright.indicators.extractor import (
    LINEAGE_COLUMNS,
    Extractor,
    parse_shared_sheets,
)
from panelwright.operators.partitioning import spread
from panelwright.operators.reshape import append
from panelwright.operators.summaries import summarize_series
from panelwright.session import run_concurrently, materialize
from panelwright.sources.exports import (
    audit_sheets,
    data_rows,
    melt_sheets,
    read_sheets,
)
from panelwright.sources.outputs import JobOutput
from panelwright.sources.tables import read_table


def extract_all(
    files: DataFrame, extractors: Sequence[Extractor], output: JobOutput
) -> list[DataFrame]:
    """Run each extractor once and queue a single warning listing all files that produced no rows."""
    sheets = parse_shared_sheets(files, extractors)

    def run_extractor(index: int) -> tuple[DataFrame, DataFrame]:
        series = materialize(extractors[index].series(sheets[index]))
        return series, extractors[index].rejected(sheets[index], series)

    extracted, rejected = zip(
        *run_concurrently(
            files.sparkSession, run_extractor, range(len(extractors)), len(extractors)
        )
    )
    output.warn("rejected_files", append(rejected))
    return list(extracted)


def _extract_to_csv(
    output: JobOutput,
    data_dir: str,
    extractor: Extractor,
    sort_cols: Sequence[str],
    drop: Sequence[str] = (),
) -> DataFrame:
    with output:
        [series] = extract_all(
            read_table(output.spark, data_dir, "export_files"), [extractor], output
        )
        series = series.drop(*drop)
        output.csv("series", series.sortWithinPartitions("file_id", *sort_cols))
    return series


def survey_index_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the monthly composite business survey index from the first column of each month.

    Also warns about files that fell back to using all categories, and writes summary statistics per file.
    """
    with JobOutput(spark, "survey_index_first", out_dir) as output:
        files = read_table(spark, data_dir, "export_files")
        [flagged_series] = extract_all(
            files, [business_survey.FirstColumnIndex()], output
        )
        series = flagged_series.drop("is_fallback")
        output.csv("series", series)
        output.warn(
            "fallback_files",
            flagged_series.where("is_fallback").select(*LINEAGE_COLUMNS).distinct(),
        )
        output.report(
            "summary",
            summarize_series(series, LINEAGE_COLUMNS, "month_start", "bsi_composite"),
        )
    return series


def survey_index_second(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the monthly composite index of actual business results from the second column of each month."""
    output = JobOutput(spark, "survey_index_second", out_dir)
    return _extract_to_csv(
        output, data_dir, business_survey.SecondColumnIndex(), ["month_start"]
    )


def survey_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories found in business survey exports, to help detect renamed or misspelt labels."""
    return business_survey.list_categories(read_table(spark, data_dir, "export_files"))


def capital_formation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract yearly fixed capital formation for the ICT industry."""
    output = JobOutput(spark, "capital_formation", out_dir)
    return _extract_to_csv(
        output, data_dir, investment.CapitalFormation(), ["stat_year"]
    )


def working_age_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the year-end population aged 15 to 64."""
    output = JobOutput(spark, "working_age_population", out_dir)
    return _extract_to_csv(
        output, data_dir, labour.WorkingAgePopulation(), ["year_end"]
    )


def productivity_quarterly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the quarterly productivity index, change and growth rate for the non-farm sector."""
    output = JobOutput(spark, "productivity_quarterly", out_dir)
    return _extract_to_csv(output, data_dir, labour.Productivity(), ["quarter_start"])


def unemployment_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the overall monthly unemployment rate."""
    output = JobOutput(spark, "unemployment_monthly", out_dir)
    return _extract_to_csv(output, data_dir, labour.UnemploymentRate(), ["month_start"])


def wage_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine exports in two layouts and two charsets into a single monthly history of total wages."""
    with JobOutput(spark, "wage_history", out_dir) as output:
        files = read_table(spark, data_dir, "export_files")
        wages = append(
            extract_all(
                files, [labour.WageFromComponents(), labour.WageFromItems()], output
            )
        )
        output.csv(
            "series", wages.orderBy("area_id", "stat_year", "stat_month", "file_id")
        )
    return wages


def price_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract nationwide monthly consumer price growth."""
    return _extract_to_csv(
        JobOutput(spark, "price_growth", out_dir),
        data_dir,
        labour.PriceGrowth(),
        ["month_start"],
    )


def exchange_rate_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the yearly exchange rate of the Korean won."""
    output = JobOutput(spark, "exchange_rate_yearly", out_dir)
    return _extract_to_csv(output, data_dir, investment.ExchangeRate(), ["stat_year"])


def loan_rate_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the monthly corporate loan rate."""
    output = JobOutput(spark, "loan_rate_monthly", out_dir)
    return _extract_to_csv(output, data_dir, investment.LoanRate(), ["month_start"])


def trade_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return yearly ICT imports and exports as separate columns. The ``series`` output is written in long format."""
    output = JobOutput(spark, "trade_totals", out_dir)
    extractor = investment.TradeAmounts()
    return extractor.totals(
        _extract_to_csv(output, data_dir, extractor, ["stat_year", "kind"])
    )


def equipment_investment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the monthly investment indices for three equipment domains."""
    output = JobOutput(spark, "equipment_investment", out_dir)
    sort_cols = ["domain_name", "month_start"]
    return _extract_to_csv(
        output, data_dir, investment.EquipmentIndices(), sort_cols, drop=["provisional"]
    )


def power_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the software industry's power consumption coefficient by year, month and hour."""
    output = JobOutput(spark, "power_profile", out_dir)
    return _extract_to_csv(output, data_dir, investment.PowerProfile(), ["stat_year"])


def sector_gdp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract quarterly ICT output and snapshot each stage (``loaded``, ``filtered``, ``long_form``) for inspection."""
    extractor = investment.SectorOutput()
    sheets = materialize(extractor.sheets(read_table(spark, data_dir, "export_files")))
    with JobOutput(spark, "sector_gdp", out_dir) as output:
        rows = data_rows(sheets, extractor.layout.labels)
        loaded = output.snapshot(
            "loaded",
            rows.select(*LINEAGE_COLUMNS, "row_no", "account", "columns", "cells"),
            "parquet",
        )
        filtered = output.snapshot(
            "filtered", loaded.where(extractor.wanted()), "parquet"
        )
        series = extractor.dated(
            output.snapshot("long_form", extractor.long_form(filtered))
        )
        output.warn("rejected_files", extractor.rejected(sheets, series))
    return series


def software_spending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract yearly research spending on software. The ``long_form`` snapshot retains non-numeric cells."""
    extractor = investment.SoftwareSpending()
    [sheets] = parse_shared_sheets(
        read_table(spark, data_dir, "export_files"), [extractor]
    )
    with JobOutput(spark, "software_spending", out_dir) as output:
        series = extractor.numbers_only(
            output.snapshot("long_form", extractor.long_form(sheets))
        )
        output.warn("rejected_files", extractor.rejected(sheets, series))
    return series


def export_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each download's charset, status and shape. Files that are not ``ok`` are copied to ``quarantine``."""
    files = spread(read_table(spark, data_dir, "export_files"), "file_id")
    is_invalid = col("status") != "ok"
    # Carry the raw bytes of invalid files through the audit so that quarantining them needs no second scan or join.
    audited = audit_sheets(read_sheets(files.withColumn("original", col("file_bytes"))))
    audited = materialize(
        audited.withColumn("file_bytes", when(is_invalid, col("original"))).drop(
            "original"
        )
    )
    quarantined = audited.where(is_invalid).select(*files.columns, "status")
    JobOutput(spark, "export_file_audit", out_dir).snapshot(
        "quarantine", quarantined, "parquet"
    )
    return audited.select(
        "file_id",
        "dataset",
        "charset",
        "has_bom",
        "status",
        "data_rows",
        "value_columns",
        "number_cells",
    )


def melt_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot all valid exports into a long table with one row per cell, and write it to ``cells``."""
    cells = melt_sheets(
        read_sheets(spread(read_table(spark, data_dir, "export_files"), "file_id"))
    )
    return JobOutput(spark, "melt_exports", out_dir).snapshot("cells", cells, "parquet")
