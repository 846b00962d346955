"""Jobs that build monthly panels: multiple named series per area, aligned to one calendar and gap-filled.

Each returns the panel in long format and writes it to ``panel`` in wide format, with one column per series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    explode,
    lit,
    replace,
    when,
)

from panelwright.functions.draws import DEFAULT_SEED
from panelwright.functions.numbers import finite_or_null
from panelwright.functions.periods import month_start, year_start
from panelwright.indicators import business_survey, investment, labour
from panelwright.indicators.extractor import Extractor
from panelwright.operators.align import (
    OPEN_MONTHS,
    OPEN_YEARS,
    STANDARD_CALENDAR,
    Calendar,
    align_to_calendar,
    unpivot_to_series,
    known_value,
    compute_period_means,
    upsample_yearly_to_monthly,
)
from panelwright.operators.backcast import backcast
from panelwright.operators.partitioning import broadcast_if_small, collect_bounded
from panelwright.operators.reshape import append, outer_join_panels
from panelwright.operators.summaries import count_missing
from panelwright.plans.exports import extract_all
from panelwright.session import materialize, create_small_dataframe
from panelwright.sources.manifest import load_manifest, explode_loaded_series
from panelwright.sources.outputs import JobOutput, logger
from panelwright.sources.tables import PANEL_KEY, get_measure_columns, read_table

AREA_KEY = ("area_id",)
AREA_SERIES_KEY = ("area_id", "series_name")

MANIFEST_CALENDAR = Calendar(date(1985, 1, 1), date(2025, 12, 1))

HIRING_BASE_SERIES = (
    "population",
    "unemployment_rate",
    "productivity_index",
    "growth_rate_qoq",
    "total_wage",
)

# Target column for each subject's models.
SUBJECT_TARGETS = {
    "hiring": "growth_rate_qoq",
    "project": "bsi_composite",
    "investing": "gdp_telecom",
}

# Base-year suffix in equipment index headers.
INDEX_BASE_SUFFIX = " (2020=100)"


def find_missing_series(
    panel: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return an (``area_id``, ``missing_series``) row for each source that has no data for an area in the panel."""
    expected = (
        panel.select(*AREA_KEY)
        .distinct()
        .withColumn("missing_series", explode(lit(list(sources))))
    )
    actual = append(
        df.select(*AREA_KEY, lit(name).alias("missing_series"))
        for name, df in sources.items()
    )
    return expected.join(actual.distinct(), expected.columns, "left_anti")


def _warn_of_missing_files(
    output: JobOutput, files: DataFrame, extractors: Sequence[Extractor]
) -> None:
    """Queue a warning listing the areas that have no files for one of the extractors' datasets."""
    datasets = [extractor.layout.dataset for extractor in extractors]
    missing_exprs = [
        when(~bool_or(col("dataset") == dataset), dataset) for dataset in datasets
    ]
    missing_by_area = files.groupBy(*AREA_KEY).agg(
        array_compact(array(*missing_exprs)).alias("absent")
    )
    output.warn(
        "areas_lacking_files",
        missing_by_area.select(*AREA_KEY, explode("absent").alias("dataset")),
    )


def _align_series(
    series: DataFrame, calendar: Calendar, keep_empty_series: bool = False
) -> DataFrame:
    means = compute_period_means(
        series, AREA_SERIES_KEY, calendar, keep_empty_series=keep_empty_series
    )
    return align_to_calendar(means, AREA_SERIES_KEY, calendar)


def _backcast_panel(series: DataFrame, calendar: Calendar, seed: int) -> DataFrame:
    """Align and backcast the series, with a separate ``known_value`` column that excludes the estimates."""
    filled = backcast(
        _align_series(series, calendar, keep_empty_series=True),
        AREA_SERIES_KEY,
        seed=seed,
    )
    method = when(col("fill_method").isin("ar", "trend"), "backcast").otherwise(
        col("fill_method")
    )
    return filled.select(
        *AREA_SERIES_KEY,
        "period_start",
        method.alias("fill_method"),
        known_value().alias("known_value"),
        "value",
    )


def publish_panel(output: JobOutput, aligned_df: DataFrame) -> DataFrame:
    """Materialize the panel and queue it for writing in wide format. An empty panel is not written.

    The ``shape`` report has the wide table's row, column and missing-cell counts, and ``missing_cells`` has the
    missing count per series. If an area lacks a series, that series counts as missing in all of the area's rows.
    """
    panel = materialize(
        aligned_df.withColumnsRenamed(
            {"period_start": "month_start", "value": "panel_value"}
        )
    )
    non_null_counts = dict(
        sorted(
            collect_bounded(
                panel.groupBy("series_name").agg(F.count("panel_value")), "series names"
            )
        )
    )
    if not non_null_counts:
        logger.error(
            "%s: there is no series to align, so no panel was written", output.job
        )
        return panel
    column_numbers = create_small_dataframe(
        output.spark, enumerate(non_null_counts, 1), "column_no int, series_name string"
    )
    cells = panel.join(
        broadcast_if_small(column_numbers, len(non_null_counts)), "series_name"
    )
    headers = [
        f"{name}_series" if name.lower() in PANEL_KEY else name
        for name in non_null_counts
    ]
    output.wide_csv(
        "panel", cells.withColumnRenamed("panel_value", "value"), PANEL_KEY, headers
    )

    row_count = panel.select(*PANEL_KEY).distinct().count()
    missing_counts = {
        name: row_count - count for name, count in non_null_counts.items()
    }
    shape = (
        row_count,
        len(PANEL_KEY) + len(non_null_counts),
        sum(missing_counts.values()),
        any(missing_counts.values()),
    )
    shape_schema = (
        "row_count long, column_count long, missing_cells long, any_missing boolean"
    )
    output.report("shape", create_small_dataframe(output.spark, [shape], shape_schema))
    output.report(
        "missing_cells",
        create_small_dataframe(
            output.spark,
            missing_counts.items(),
            "series_name string, missing_cells long",
        ),
    )
    return panel


def hiring_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = STANDARD_CALENDAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Align and backcast each area's five base hiring series, business survey index and ICT capital formation."""
    base = read_table(spark, data_dir, "hiring_base")
    files = read_table(spark, data_dir, "export_files")
    extractors = [business_survey.SecondColumnIndex(), investment.CapitalFormation()]
    with JobOutput(spark, "hiring_panel", out_dir) as output:
        bsi, capital = extract_all(files, extractors, output)
        export_sources = {"bsi_composite": bsi, "gfcf_ict_real": capital}
        output.warn("areas_lacking_series", find_missing_series(base, export_sources))

        yearly_capital = unpivot_to_series(
            capital, AREA_KEY, year_start("stat_year"), {"gfcf_ict_real": "gfcf_real"}
        )
        monthly_bsi = unpivot_to_series(bsi, AREA_KEY, "month_start", ["bsi_composite"])
        export_series = upsample_yearly_to_monthly(
            compute_period_means(yearly_capital, AREA_SERIES_KEY, OPEN_YEARS),
            AREA_SERIES_KEY,
        ).unionByName(
            compute_period_means(monthly_bsi, AREA_SERIES_KEY, OPEN_MONTHS).drop(
                "obs_count"
            )
        )
        areas = base.select(*AREA_KEY).distinct()
        series = append(
            [
                unpivot_to_series(base, AREA_KEY, "month_start", HIRING_BASE_SERIES),
                export_series.join(areas, list(AREA_KEY), "left_semi"),
                areas.withColumn("series_name", explode(lit(list(export_sources)))),
            ]
        )
        return publish_panel(output, _backcast_panel(series, calendar, seed))


def hiring_sources_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Build each area's base hiring panel from five raw export types, filling leading gaps by trend extrapolation."""
    extractors = [
        labour.WorkingAgePopulation(),
        labour.UnemploymentRate(),
        labour.Productivity(),
        business_survey.FirstColumnIndex(),
        labour.WageFromComponents(),
        labour.WageFromItems(),
    ]
    with JobOutput(spark, "hiring_sources_panel", out_dir) as output:
        files = read_table(spark, data_dir, "export_files")
        population, unemployment, productivity, bsi, *wages = extract_all(
            files, extractors, output
        )
        _warn_of_missing_files(output, files, extractors)
        quarterly_columns = ["productivity_index", "change_qoq", "growth_rate_qoq"]
        series = append(
            [
                unpivot_to_series(
                    population.where(col("population") != 0),
                    AREA_KEY,
                    "year_end",
                    ["population"],
                ),
                unpivot_to_series(
                    unemployment, AREA_KEY, "month_start", ["unemployment_rate"]
                ),
                unpivot_to_series(
                    productivity, AREA_KEY, "quarter_start", quarterly_columns
                ),
                unpivot_to_series(
                    bsi, AREA_KEY, "month_start", {"bsi": "bsi_composite"}
                ),
                unpivot_to_series(
                    append(wages),
                    AREA_KEY,
                    month_start("stat_year", "stat_month"),
                    ["total_wage"],
                ),
            ]
        )
        filled = backcast(
            _align_series(series, calendar),
            AREA_SERIES_KEY,
            use_model=False,
            noise_scale=0,
        )
        return publish_panel(output, filled.drop("obs_count"))


def investing_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Build each area's investing panel from seven raw export types, filling edge gaps with the nearest value."""
    with JobOutput(spark, "investing_panel", out_dir) as output:
        return build_investing_series(
            read_table(spark, data_dir, "export_files"), output, calendar
        )


def build_investing_series(
    files: DataFrame, output: JobOutput, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Build the long-format investing panel from export files, and queue its wide-format output and warnings."""
    extractors = [
        investment.TradeAmounts(),
        investment.ExchangeRate(),
        investment.CapitalFormation(),
        investment.SoftwareSpending(),
        investment.LoanRate(),
        investment.SectorOutput(),
        investment.EquipmentIndices(),
    ]
    trade, exchange, capital, software, loans, gdp, equipment = extract_all(
        files, extractors, output
    )
    _warn_of_missing_files(output, files, extractors)
    yearly_sources = [
        (investment.TradeAmounts.totals(trade), ["ict_export", "ict_import"]),
        (exchange, ["exchange_rate"]),
        (capital, ["gfcf_real"]),
        (software, {"software_investment": "amount"}),
    ]
    yearly = append(
        unpivot_to_series(df, AREA_KEY, year_start("stat_year"), columns)
        for df, columns in yearly_sources
    )
    divisor = when(col("series_name") == "exchange_rate", 1).otherwise(12)
    equipment_name = replace(
        concat_ws("_", "domain_name", "index_type"), lit(INDEX_BASE_SUFFIX), lit("")
    )
    series = append(
        [
            upsample_yearly_to_monthly(
                compute_period_means(yearly, AREA_SERIES_KEY, OPEN_YEARS),
                AREA_SERIES_KEY,
                divisor,
            ),
            unpivot_to_series(
                loans, AREA_KEY, "month_start", {"corporate_loan_rate": "loan_rate"}
            ),
            unpivot_to_series(gdp, AREA_KEY, "quarter_start", ["sector_gdp"]),
            equipment.select(
                *AREA_KEY,
                equipment_name.alias("series_name"),
                col("month_start").alias("period_start"),
                col("index_value").alias("value"),
            ),
        ]
    )
    return publish_panel(
        output, _align_series(series, calendar).drop("fill_method", "obs_count")
    )


def _load_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_manifest(
        read_table(spark, data_dir, "load_manifest"),
        read_table(spark, data_dir, "series_files"),
    )


def manifest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each manifest entry, including the reason for any failure."""
    entries = _load_manifest_entries(spark, data_dir)
    return entries.select(
        "entry_id", *AREA_SERIES_KEY, "status", "data_rows", "usable_rows"
    )


def manifest_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = MANIFEST_CALENDAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load, align and backcast every series listed in the manifest."""
    entries = _load_manifest_entries(spark, data_dir)
    with JobOutput(spark, "manifest_panel", out_dir) as output:
        skipped = entries.where(col("status") != "loaded")
        output.warn(
            "skipped_entries",
            skipped.select("entry_id", *AREA_SERIES_KEY, "file_name", "status"),
        )
        return publish_panel(
            output, _backcast_panel(explode_loaded_series(entries), calendar, seed)
        )


def join_subject_panels(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Outer join the three subjects' targets to a full monthly calendar per area, with a presence flag per panel."""
    targets = {
        subject: read_table(spark, data_dir, f"{subject}_base").select(
            *PANEL_KEY, finite_or_null(target).alias(target)
        )
        for subject, target in SUBJECT_TARGETS.items()
    }
    return outer_join_panels(targets, AREA_KEY, calendar)


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per panel, area and measure."""
    panels = {
        f"{subject}_base": read_table(spark, data_dir, f"{subject}_base")
        for subject in SUBJECT_TARGETS
    }
    return append(
        count_missing(panel, AREA_KEY, get_measure_columns(panel)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, panel in panels.items()
    )
