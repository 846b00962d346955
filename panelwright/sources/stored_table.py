"""A plain Parquet table that supports idempotent upserts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from panelwright.operators.selection import first_per_group
from panelwright.session import create_small_dataframe
from panelwright.sources.files import StorePath

# Files are sorted by key hash and use small pages, so a pushed-down filter on up to this many keys reads only their pages.
_MAX_PUSHED_KEYS = 500
_ROW_POSITION_BITS = 40
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table: each upsert writes one ``version`` directory, and reads take each key's latest row.

    An upsert writes only the changed rows and modifies no other version, so a failure loses no data and a retry with
    the same version number produces the same table. Every ``full_copy_every``-th version is a full snapshot, and reads
    never go back past the last one; earlier versions are left to the directory's retention policy. Each version is hash
    partitioned into ``buckets`` by the first key. Neither setting may change during the table's lifetime.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    full_copy_every: int = 20
    buckets: int = 16

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were just ``before`` the given version.

        ``matching`` must contain the first key column and may contain others. Only rows that match it are returned, and
        only their buckets and pages are scanned.
        """
        end_version = self.next_version() if before is None else before
        versions = range(
            max(end_version - 1, 0) // self.full_copy_every * self.full_copy_every,
            end_version,
        )
        buckets_to_scan, pushdown_filter = range(self.buckets), lit(True)
        if matching is not None and versions:
            buckets_to_scan, pushdown_filter = self._narrowed(matching)
        partition_paths = [
            f"{self._folder(version)}/bucket={bucket}"
            for version in versions
            for bucket in StorePath(self.spark, self._folder(version)).numbered(
                "bucket"
            )
            if bucket in buckets_to_scan
        ]
        if not partition_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, _place long, version long, bucket int"
        )
        df = (
            reader.option("basePath", self.path)
            .parquet(*partition_paths)
            .where(pushdown_filter)
        )
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi").select(
                df.columns
            )
        if len(versions) > 1:
            df = first_per_group(df, self.keys, [desc("version")])
        return df.drop("_place", "version", "bucket")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must be unique by key. Versions start at 0, and only the latest may be rewritten."""
        if version and not self._is_complete(version - 1):
            raise ValueError(
                f"{self.path} has no version {version - 1} for version {version} to follow."
            )
        if version and version % self.full_copy_every == 0:
            df = df.unionByName(
                self.read(before=version).join(df, list(self.keys), "left_anti")
            )
        bucketed = df.withColumns(
            {"bucket": self._bucket(), "_place": self._place()}
        ).hint("rebalance", "bucket")
        writer = bucketed.sortWithinPartitions("bucket", "_place", *self.keys).write
        writer = writer.options(partitionOverwriteMode="static", **_SMALL_PAGE_OPTIONS)
        writer.partitionBy("bucket").mode("overwrite").parquet(self._folder(version))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        versions_desc = reversed(StorePath(self.spark, self.path).numbered("version"))
        return next(filter(self._is_complete, versions_desc), -1) + 1

    def _narrowed(self, matching: DataFrame) -> tuple[Collection[int], Column]:
        """Return the buckets to scan and a predicate for page pruning, which is always true if there are too many keys."""
        sort_keys = [
            row[0]
            for row in matching.select(self._place())
            .distinct()
            .head(_MAX_PUSHED_KEYS + 1)
        ]
        if len(sort_keys) > _MAX_PUSHED_KEYS:
            return matching.agg(collect_set(self._bucket())).first()[0], lit(True)
        # Use OR because an IN list is pushed down only as a min/max range. Files without _place are scanned in full.
        predicates = [
            "_place IS NULL",
            *[f"_place = {sort_key}L" for sort_key in sort_keys],
        ]
        return {sort_key >> _ROW_POSITION_BITS for sort_key in sort_keys}, expr(
            " OR ".join(predicates)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _is_complete(self, version: int) -> bool:
        return StorePath(self.spark, self._folder(version)).is_complete()

    def _hash(self) -> Column:
        return xxhash64(col(self.keys[0]).cast("string"))

    def _bucket(self) -> Column:
        return pmod(self._hash(), lit(self.buckets))

    def _place(self) -> Column:
        """Return the sort key: a hash with the bucket in its high bits, so min/max ranges never overlap across buckets."""
        return shiftleft(self._bucket(), _ROW_POSITION_BITS) + shiftrightunsigned(
            self._hash(), 64 - _ROW_POSITION_BITS
        )
