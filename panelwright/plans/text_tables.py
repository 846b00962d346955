"""Jobs over source data ingested as strings: the wide ``annual_sheet`` and long ``staged_cells`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, substring, when

from panelwright.functions import periods
from panelwright.functions.numbers import to_base_unit, to_number
from panelwright.functions.text import (
    clean_text,
    first_non_empty_label,
    map_code,
    first_matching_label,
    trim_whitespace,
)
from panelwright.operators.reshape import melt, pivot_mean
from panelwright.operators.selection import columns_matching, filter_with_fallback
from panelwright.operators.timeline import Timeline
from panelwright.sources.outputs import JobOutput
from panelwright.sources.tables import read_table

SECTOR_LEVELS = ("level1", "level2", "level3")

# Sector labels for the ICT industry and the all-sector total.
ICT_SECTOR = "정보통신업"
ALL_SECTORS = "전부문"

# Each month appears twice in a business survey: first the outlook, then the actual result.
SURVEY_VALUE_TYPES = {0: "전망", 1: "실적"}

# Map equipment domain and index type labels to column name prefixes and suffixes.
EQUIPMENT_DOMAINS = {
    "반도체 제조용 기계": "chip",
    "전기기기 및 장치": "electric",
    "컴퓨터사무용기계": "computer",
}
INDEX_TYPES = {"원지수 (2020=100)": "raw", "계절조정지수 (2020=100)": "adjusted"}


def _unpivot_yearly_amounts(sheet: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot year columns such as ``y2019`` into rows with ``stat_year`` and ``amount`` in KRW."""
    cells = melt(
        sheet,
        [*id_columns, "unit_name"],
        columns_matching(sheet, r"y\d{4}"),
        "year_column",
        "cell",
    )
    return cells.select(
        *id_columns,
        substring("year_column", 2, 4).cast("int").alias("stat_year"),
        to_base_unit(to_number("cell"), "unit_name").alias("amount"),
    )


def melt_annual_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the annual sheet by year, normalizing units and using each row's most specific sector label."""
    sheet = read_table(spark, data_dir, "annual_sheet").withColumn(
        "sector", first_non_empty_label(*reversed(SECTOR_LEVELS))
    )
    return _unpivot_yearly_amounts(sheet, ["sheet_row_id", "area_id", "sector"])


def sheet_sector_totals(
    spark: SparkSession, data_dir: str, sector: str = ICT_SECTOR
) -> DataFrame:
    """Sum a sector's amounts per area and year, matching on any level and falling back to the all-sector total."""
    is_sector = first_matching_label(
        {level: [sector] for level in SECTOR_LEVELS}
    ).isNotNull()
    basis = when(is_sector, "sector").when(
        col("level1").contains(ALL_SECTORS), "fallback"
    )
    candidates = (
        read_table(spark, data_dir, "annual_sheet")
        .withColumn("basis", basis)
        .dropna(subset="basis")
    )
    totals = (
        _unpivot_yearly_amounts(candidates, ["area_id", "basis"])
        .groupBy("area_id", "stat_year", "basis")
        .agg(
            coalesce(F.sum("amount"), lit(0.0)).alias("total"),
            count("*").alias("row_count"),
        )
    )
    return filter_with_fallback(
        totals, ["area_id"], col("basis") == "sector", lit(True)
    ).drop("is_fallback")


def sheet_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the annual sheet to CSV and read it back, preserving Korean text, quotes and line breaks."""
    sheet = read_table(spark, data_dir, "annual_sheet")
    return JobOutput(spark, "sheet_csv_round_trip", out_dir).snapshot(
        "annual_sheet", sheet
    )


def type_staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged cell into a cleaned category, period start and end dates, and an amount in KRW."""
    parsed_df = (
        read_table(spark, data_dir, "staged_cells")
        .withColumn(
            "period",
            periods.strip_month_suffix(
                periods.without_provisional_mark("period_label")
            ),
        )
        .withColumns(
            {
                "period_kind": periods.period_kind("period"),
                "period_start": periods.parse_period("period"),
            }
        )
    )
    return parsed_df.select(
        "cell_id",
        clean_text("category").alias("category"),
        periods.is_provisional("period_label").alias("provisional"),
        "period_kind",
        "period_start",
        periods.period_end("period_start", "period_kind").alias("period_end"),
        to_base_unit(to_number("cell_text"), "unit_name").alias("amount"),
    )


def number_repeated_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label business survey cells as outlook or actual by their occurrence index per area, category and period."""
    cells = (
        read_table(spark, data_dir, "staged_cells")
        .where(col("dataset") == "survey")
        .select(
            "cell_id",
            "area_id",
            clean_text("category").alias("category"),
            periods.strip_duplicate_suffix("period_label").alias("base_label"),
        )
    )
    timeline = Timeline(["area_id", "category", "base_label"], ["cell_id"]).split_large(
        cells
    )
    return (
        timeline.number(cells, "occurrence")
        .withColumn("occurrence", (col("occurrence") - 1).cast("int"))
        .withColumn("reading_kind", map_code("occurrence", SURVEY_VALUE_TYPES))
    )


def pivot_equipment_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot staged equipment indices to one row per area and month, with one column per domain and index type."""
    domain = map_code(trim_whitespace("category"), EQUIPMENT_DOMAINS)
    index_type = map_code(trim_whitespace("measure_name"), INDEX_TYPES)
    equipment_df = (
        read_table(spark, data_dir, "staged_cells")
        .where(col("dataset") == "equipment")
        .select(
            "area_id",
            periods.parse_month("period_label").alias("month_start"),
            concat(domain, lit("_"), index_type).alias("index_name"),
            to_number("cell_text").alias("index_value"),
        )
        .dropna(subset="month_start")
    )
    pivot_values = [
        f"{prefix}_{suffix}"
        for prefix in EQUIPMENT_DOMAINS.values()
        for suffix in INDEX_TYPES.values()
    ]
    return pivot_mean(
        equipment_df,
        ["area_id", "month_start"],
        "index_name",
        "index_value",
        pivot_values,
    )
