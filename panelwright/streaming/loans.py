"""Maintain the latest loan rate per area and month as export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, lit

from panelwright.indicators.extractor import LINEAGE_COLUMNS, parse_shared_sheets
from panelwright.indicators.investment import LoanRate
from panelwright.operators.selection import first_per_group
from panelwright.session import run_concurrently, materialize
from panelwright.sources.outputs import JobOutput
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.tables import PANEL_KEY, table_path
from panelwright.streaming.runner import run_available_now, stream_table

EXPORT_FILES_SCHEMA = "file_id long, area_id long, dataset string, fetched_at timestamp_ntz, file_bytes binary"


class LoanRateIngest:
    """Maintains the ``rates`` table and records loan files that yield no values in ``quarantine``.

    Each area and month takes its rate from the most recently fetched file with a value, regardless of arrival order.
    Ties are broken by the highest ``file_id``.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        rates_schema = "area_id long, month_start date, loan_rate double, file_id long, fetched_at timestamp_ntz"
        self.rates = StoredTable(spark, f"{base_dir}/rates", rates_schema, PANEL_KEY)
        quarantine_schema = "file_id long, area_id long, dataset string, reason string"
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", quarantine_schema, ["file_id"]
        )

    def run(self, files: DataFrame) -> None:
        """Ingest all files that have arrived since the last run."""
        loan_files = files.where(col("dataset") == LoanRate.layout.dataset)
        run_available_now(
            files.sparkSession,
            loan_files.writeStream.foreachBatch(self.add_batch),
            f"{self.folder}/checkpoint",
        )

    def add_batch(self, files: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of files. Only earlier versions are read, so replaying a batch is idempotent."""
        extractor = LoanRate(origin=(*LINEAGE_COLUMNS, "fetched_at"))
        [sheets] = parse_shared_sheets(files, [extractor])
        by_file_month = extractor.series(sheets).groupBy(
            *extractor.origin, "month_start"
        )
        new_rates = materialize(by_file_month.agg(avg("loan_rate").alias("loan_rate")))
        stored_rates = self.rates.read(
            before=batch_id, matching=new_rates.select("area_id")
        ).withColumn("_stored", lit(True))
        latest_first = [desc("fetched_at"), desc("file_id"), desc("_stored")]
        candidates = stored_rates.unionByName(
            new_rates.withColumn("_stored", lit(False))
        )
        latest_rates = first_per_group(candidates, PANEL_KEY, latest_first)
        upserts = [
            (self.rates, latest_rates.where(~col("_stored")).drop("_stored")),
            (self.quarantine, extractor.rejected(sheets, new_rates)),
        ]
        run_concurrently(
            files.sparkSession, lambda pair: pair[0].upsert(pair[1], batch_id), upserts
        )


def stream_loan_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, staged: bool = False
) -> DataFrame:
    """Ingest the exports as a stream and return the latest corporate loan rate per area and month."""
    output = JobOutput(spark, "stream_loan_ingest", out_dir)
    ingest = LoanRateIngest(spark, output.folder)
    ingest.run(
        stream_table(
            spark,
            table_path(data_dir, "export_files"),
            EXPORT_FILES_SCHEMA,
            output.folder,
            staged,
        )
    )
    return ingest.rates.read().drop("fetched_at")
