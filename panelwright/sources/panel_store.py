"""Store panels as tables bucketed identically by area, so they can be joined and aligned without a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from panelwright.session import session_settings
from panelwright.sources.files import StorePath

_BUCKETED_JOIN_CONF = {
    # Otherwise Spark shuffles for a join on area and month, even though bucketing by area already co-locates the rows.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Keep one task per bucket even for a broadcast join, so that the output also has one file per bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Spark 4.1 treats a union of bucketed scans as bucketed but concatenates them, so it aggregates each one separately.
    "spark.sql.unionOutputPartitioning": "false",
}


class PanelStore:
    """Versioned tables in ``<base_dir>/buckets=<n>/<name>/version=<v>``, all bucketed by the same ``keys``.

    The first run fixes the bucket count, which defaults to its number of shuffle partitions. Rows per area are bounded
    by the calendar, so buckets are not skewed. Saving an existing name adds a version: nothing is overwritten, and a
    failed write is never read. Spark gets bucketing metadata only from its catalog, so each version in use is
    registered as an external table.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        keys: Sequence[str] = ("area_id",),
        buckets: int | None = None,
    ) -> None:
        existing_buckets = next(
            iter(StorePath(spark, base_dir).numbered("buckets")), None
        )
        if existing_buckets and buckets and buckets != existing_buckets:
            raise ValueError(
                f"The panels in {base_dir} lie in {existing_buckets} buckets, not {buckets}."
            )
        self.spark, self.keys = spark, list(keys)
        self.buckets = (
            existing_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._root = f"{StorePath(spark, base_dir).in_full()}/buckets={self.buckets}"

    def joins(self) -> AbstractContextManager[None]:
        """Return a context in which actions use bucketed joins, even if the join keys include non-bucketing columns.

        Aggregations over a union of stored panels must also run in this context.
        """
        return session_settings(self.spark, _BUCKETED_JOIN_CONF)

    def save(self, name: str, panel: DataFrame) -> DataFrame:
        """Write a table with one file per bucket and read it back. Tables derived from stored panels need no shuffle."""
        version_dir = self._folder(name, max(self._versions(name), default=-1) + 1)
        writer = (
            panel.repartition(self.buckets, *self.keys)
            .write.bucketBy(self.buckets, self.keys)
            .sortBy(self.keys)
        )
        with self.joins():
            writer.saveAsTable(
                _table_name(version_dir), "parquet", path=f"{version_dir}/rows"
            )
        panel.limit(0).write.parquet(f"{version_dir}/schema")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table, whether it was saved in this session or an earlier one."""
        version_dir = self._newest(name)
        if version_dir is None:
            raise FileNotFoundError(f"No panel {name!r} is stored in {self._root}.")
        if not self.spark.catalog.tableExists(_table_name(version_dir)):
            schema_ddl = self.spark.read.parquet(f"{version_dir}/schema").schema.toDDL()
            keys = ", ".join(self.keys)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {_table_name(version_dir)} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {f'{version_dir}/rows'!r}"
            )
        return self.spark.table(_table_name(version_dir))

    def __contains__(self, name: str) -> bool:
        return self._newest(name) is not None

    def _folder(self, name: str, version: int) -> str:
        return f"{self._root}/{name}/version={version}"

    def _versions(self, name: str) -> list[int]:
        return StorePath(self.spark, f"{self._root}/{name}").numbered("version")

    def _newest(self, name: str) -> str | None:
        version_dirs = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in version_dirs
                if StorePath(self.spark, f"{path}/schema").is_complete()
            ),
            None,
        )


def _table_name(version_dir: str) -> str:
    return f"panel_{hashlib.sha256(version_dir.encode()).hexdigest()[:24]}"
