"""Jobs that join the subject panels from a store bucketed by area.

The panels are shuffled once, when written to ``<out_dir>/panel_store``. Later jobs with the same ``out_dir`` reuse
them, unless ``reload`` is set, and join them without a shuffle. Results are written back to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, trunc

from panelwright.operators.align import Calendar
from panelwright.operators.fill import nullify_non_finite
from panelwright.operators.reshape import (
    collect_dates_by_key,
    join_by_period,
    left_join_panels,
)
from panelwright.plans.panels import AREA_KEY, STANDARD_CALENDAR, SUBJECT_TARGETS
from panelwright.sources.outputs import JobOutput
from panelwright.sources.panel_store import PanelStore
from panelwright.sources.tables import get_measure_columns, read_table


def load_subject_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reload: bool = False
) -> PanelStore:
    """Return a store with the ``hiring``, ``project`` and ``investing`` panels and the union of their ``months``.

    Non-finite values are replaced with null.
    """
    store = PanelStore(spark, JobOutput(spark, "panel_store", out_dir).folder, AREA_KEY)

    def save_panel(subject: str) -> DataFrame:
        panel = read_table(spark, data_dir, f"{subject}_base")
        return store.save(
            subject, nullify_non_finite(panel, get_measure_columns(panel))
        )

    if reload or "months" not in store:
        store.save(
            "months", collect_dates_by_key(map(save_panel, SUBJECT_TARGETS), AREA_KEY)
        )
    return store


def lined_up(store: PanelStore, calendar: Calendar = STANDARD_CALENDAR) -> DataFrame:
    """Return the full outer join of the three panels and the calendar, prefixing each measure with its subject."""
    panels = {subject: store.read(subject) for subject in SUBJECT_TARGETS}
    prefixed_panels = {
        subject: panel.withColumnsRenamed(
            {name: f"{subject}_{name}" for name in get_measure_columns(panel)}
        )
        for subject, panel in panels.items()
    }
    return left_join_panels(store.read("months"), prefixed_panels, calendar)


def enriched(store: PanelStore) -> DataFrame:
    """Join the hiring panel to two project sentiment indices by month and two investing averages by year."""
    month, year = (
        trunc("month_start", unit).alias("period_start") for unit in ("month", "year")
    )
    sentiment = store.read("project").select(*AREA_KEY, month, "bsi_composite", "ccsi")
    mean_exprs = [
        avg(name).alias(f"yearly_{name}")
        for name in ("gfcf_real", "software_investment")
    ]
    investment = store.read("investing").groupBy(*AREA_KEY, year).agg(*mean_exprs)
    return join_by_period(
        join_by_period(store.read("hiring"), sentiment, AREA_KEY),
        investment,
        AREA_KEY,
        unit="year",
    )


def line_up_stored_panels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload: bool = False,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Join all measures of the three subjects to a full monthly calendar per area, with a presence flag per panel."""
    store = load_subject_store(spark, data_dir, out_dir, reload)
    return store.save("lined_up", lined_up(store, calendar))


def enrich_stored_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reload: bool = False
) -> DataFrame:
    """Enrich the hiring panel with monthly business and consumer sentiment and yearly mean investment."""
    store = load_subject_store(spark, data_dir, out_dir, reload)
    return store.save("hiring_enriched", enriched(store))
