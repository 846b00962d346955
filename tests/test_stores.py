"""Tests for persisted state: bucketed panels, quantile summaries, the incremental tier table and keyed tables."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwright.operators.quantile_summaries import (
    estimate_quantiles,
    merge,
    build_quantile_summary,
    compact_summary,
)
from panelwright.operators.tiers import STANDARD_LEVELS
from panelwright.plans.stored_panels import enriched, lined_up, load_subject_store
from panelwright.plans.tier_loads import IncrementalTierTable, refresh_tier_cuts
from panelwright.session import materialize, session_settings, create_small_dataframe
from panelwright.sources.panel_store import PanelStore
from panelwright.sources.stored_table import StoredTable
from tests.support import NAN, assert_rows_equal, physical_plan

QUANTILE_LEVELS = STANDARD_LEVELS.by_cut_column()


def assert_within_rank_error(
    values: np.ndarray, level: float, estimate: float, rank_error: float = 0.001
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (level + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (level - rank_error) * len(values) - 1


def test_bucketed_panels_join_without_shuffle(spark, tiny_tables, tmp_path, capsys):
    load_subject_store(spark, tiny_tables, tmp_path)
    store = load_subject_store(spark, "the tables are not read again", tmp_path)
    with store.joins(), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        left_join_plan, full_join_plan = (
            physical_plan(join_fn(store), capsys) for join_fn in (enriched, lined_up)
        )
    assert (
        left_join_plan.count("SortMergeJoin") == 2
        and "Exchange" not in left_join_plan + full_join_plan
    )


def test_reopened_store_reads_latest_complete_version_and_keeps_bucket_count(
    spark, tmp_path
):
    store = PanelStore(spark, str(tmp_path), ["id"], buckets=3)
    ids_df = spark.range(20)
    store.save("panel", ids_df.where("id < 0"))
    store.save("panel", ids_df)
    (tmp_path / "buckets=3/panel/version=2/rows").mkdir(parents=True)
    for table in spark.sql("SHOW TABLES LIKE 'panel_*'").collect():
        if str(tmp_path) in "".join(spark.table(table.tableName).inputFiles()):
            spark.sql(f"DROP TABLE {table.tableName}")

    reopened_store = PanelStore(spark, str(tmp_path), ["id"])
    assert reopened_store.buckets == 3 and "other" not in reopened_store
    assert_rows_equal(
        reopened_store.read("panel").join(
            reopened_store.save("other", ids_df).hint("merge"), "id"
        ),
        ids_df,
    )
    with pytest.raises(ValueError, match="3 buckets"):
        PanelStore(spark, str(tmp_path), ["id"], buckets=4)


def test_merged_summaries_stay_small_and_within_rank_error(spark):
    rng = np.random.default_rng(3)
    batches = [
        rng.lognormal(size=60_000),
        np.arange(30_000.0),
        rng.integers(3, size=9000) * 1.0,
        np.ones(1),
    ]
    batch_dfs = [
        spark.createDataFrame(pa.table({"x": np.r_[batch, NAN, np.inf]}))
        for batch in batches
    ]
    summary_df = materialize(merge(build_quantile_summary(df, "x") for df in batch_dfs))
    levels = {
        f"q{percent}": percent / 100 for percent in (0, 1, 7, 30, 50, 60, 85, 99, 100)
    }
    estimates = estimate_quantiles(summary_df, levels).first()
    values = np.concatenate(batches)
    assert estimates.value_count == len(values) and summary_df.count() < 4010
    for name, level in levels.items():
        assert_within_rank_error(values, level, estimates[name])


def test_compacted_summaries_stay_within_rank_error_over_hundreds_of_batches(
    spark, tmp_path
):
    rank_error = 0.05
    keys = ["order"]
    numbers = np.arange(500_000.0)
    datasets = {
        "rising": numbers,
        "falling": -numbers,
        "shuffled": np.random.default_rng(4).permutation(numbers),
    }
    datasets |= {
        "a third tied": np.where(numbers % 3, datasets["shuffled"], 7.0),
        None: numbers[:30],
    }
    arrow_tables = [
        pa.table(
            {
                "order": pa.array([name] * len(x), pa.string()),
                "batch": np.arange(len(x)) // 1000,
                "x": x,
            }
        )
        for name, x in datasets.items()
    ]
    pq.write_table(pa.concat_tables(arrow_tables), tmp_path / "feeds.parquet")
    df = spark.read.parquet(str(tmp_path))
    batch_summaries_df = materialize(
        build_quantile_summary(df, "x", [*keys, "batch"], rank_error)
    )
    summary_df = batch_summaries_df.drop("batch").limit(0)
    for iteration in range(20):
        incoming_df = batch_summaries_df.where(f"batch DIV 25 = {iteration}").drop(
            "batch"
        )
        summary_df = spark.createDataFrame(
            compact_summary(
                merge([summary_df, incoming_df], keys), keys, rank_error
            ).toArrow()
        )

    summary_pdf = summary_df.toPandas()
    assert (
        summary_pdf["generation"].max() == 2
        and len(summary_pdf) < batch_summaries_df.count() / 15
    )
    for name, values in datasets.items():
        group_pdf = summary_pdf[
            summary_pdf["order"].fillna("") == (name or "")
        ].sort_values("value")
        ranks = np.r_[0, group_pdf["weight"].cumsum()]
        sorted_values = np.sort(values)
        rank_diffs = ranks[
            np.searchsorted(group_pdf["value"], sorted_values, "right")
        ] - np.searchsorted(sorted_values, sorted_values, "right")
        assert ranks[-1] == len(values) and group_pdf["value"].isin(values).all()
        assert np.abs(rank_diffs).max() <= (rank_error * len(values) if name else 0)


def test_compaction_shifts_ranks_by_at_most_half_a_step_with_large_weights(spark):
    weights = np.random.default_rng(2).integers(1, 2**50, size=3000)
    table = pa.table(
        {
            "generation": np.zeros(3000, np.int32),
            "value": np.arange(3000.0),
            "weight": weights,
        }
    )
    summary_pdf = compact_summary(
        spark.createDataFrame(table), rank_error=0.01
    ).toPandas()
    compacted_weights = np.zeros_like(weights)
    compacted_weights[summary_pdf["value"].astype(int)] = summary_pdf["weight"]
    assert len(summary_pdf) <= 402 and compacted_weights.sum() == weights.sum()
    assert np.abs((compacted_weights - weights).cumsum()).max() <= weights.sum() // 800
    assert compact_summary(spark.createDataFrame(table).limit(0)).isEmpty()


def test_tier_table_stores_compacted_summary(spark, tmp_path):
    tier_table = IncrementalTierTable(spark, str(tmp_path), "x", rank_error=0.1)
    for load_id in range(9):
        tier_table.apply(
            load_id,
            spark.range(500 * load_id, 500 * load_id + 500, numPartitions=1).selectExpr(
                "double(id) AS x"
            ),
        )
    cuts = tier_table.cuts(8).first()
    assert (
        cuts.value_count == 4500
        and spark.read.parquet(f"{tmp_path}/summary/load=8").count() <= 42
    )
    for name, level in QUANTILE_LEVELS.items():
        assert_within_rank_error(np.arange(4500.0), level, cuts[name], 0.1)


def test_tier_table_loads_are_idempotent_and_do_not_reread_earlier_rows(
    spark, tmp_path
):
    def make_batch_df(values, group="a"):
        return create_small_dataframe(
            spark, [(group, value) for value in values], "name string, x double"
        )

    tier_table = IncrementalTierTable(spark, str(tmp_path), "x", ["name"])
    tier_table.apply(1, make_batch_df(range(1, 11)))
    tier_table.apply(1, make_batch_df([99]))
    first_load_files = {
        file: file.read_bytes() for file in tmp_path.glob("rows/load=1/*.parquet")
    }
    # Apply the next load with the earlier rows corrupted and a directory left over from a failed attempt.
    for file in first_load_files:
        file.write_bytes(b"not Parquet")
    (tmp_path / "rows/load=3").mkdir()
    IncrementalTierTable(spark, str(tmp_path), "x", ["name"]).apply(
        3, make_batch_df(range(11, 21)).union(make_batch_df([NAN], None))
    )
    for file, content in first_load_files.items():
        file.write_bytes(content)

    expected = [
        ("a", x, 10, 9, 6, 3, tier, 1) for x, tier in enumerate("CCBBBAAASS", 1)
    ]
    expected += [
        ("a", x, 20, 17, 12, 6, tier, 3) for x, tier in enumerate("BAAAAASSSS", 11)
    ]
    assert_rows_equal(
        tier_table.read().fillna(-1.0, "x"),
        [*expected, (None, -1, 0, None, None, None, None, 3)],
    )
    with pytest.raises(ValueError, match="too late"):
        tier_table.apply(2, make_batch_df([1]))


def test_key_lookup_scans_small_fraction_of_large_stored_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long", ["id"])
    lookup_ids = range(7, 1_000_000, 10_000)
    table.upsert(spark.range(1_000_000), 0)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(
            matching=create_small_dataframe(spark, zip(lookup_ids), "id long")
        )
        assert sorted(row.id for row in matched_df.collect()) == list(lookup_ids)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 100 <= scan.metrics().apply("numOutputRows").value() <= 60_000
    assert table.read(matching=spark.range(5000, 6000)).count() == 1000
