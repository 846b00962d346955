"""Tests for consistent-hash sharding: parity with a sequential reference, balance and minimal data movement."""

import bisect
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from panelwright.llm.sharding import (
    assign_shards,
    build_hash_ring,
    ring_position,
    write_shards,
)
from panelwright.session import run_concurrently
from tests.llm.support import documents, has_python_operators
from tests.support import as_tuples, assert_rows_equal


def reference_shard_assignment(
    positions: dict[int, int], ring: list[tuple], capacities: list[int]
) -> list[tuple]:
    """Return ``(id, shard, slot, home_shard)`` rows. In each round, pending keys skip shards filled in earlier rounds."""
    ring = sorted(ring, key=lambda node: node[1])
    node_positions = [node[1] for node in ring]
    shards = [[] for _ in capacities]
    ring_index = {
        key: bisect.bisect_left(node_positions, position)
        for key, position in positions.items()
    }
    pending = sorted(
        positions, key=lambda key: (ring[ring_index[key]][0], -positions[key])
    )
    while pending:
        has_capacity, queue, pending = (
            [len(keys) < capacity for keys, capacity in zip(shards, capacities)],
            pending,
            [],
        )
        for key in queue:
            shard = next(
                candidate
                for _, _, candidate in ring[ring_index[key] :] + ring
                if has_capacity[candidate]
            )
            (
                shards[shard] if len(shards[shard]) < capacities[shard] else pending
            ).append(key)
    return [
        (key, shard_id, slot, ring[ring_index[key]][2])
        for shard_id, keys in enumerate(shards)
        for slot, key in enumerate(keys)
    ]


def assert_balanced_and_contiguous(rows, shard_count: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    counts = [len(slots_by_shard[shard]) for shard in range(shard_count)]
    assert len(slots_by_shard) == shard_count and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0, [143] * 6 + [142]), (0.12, [160] * 7)]
)
def test_shard_assignment_matches_reference(spark, slack, capacities):
    keys_df = spark.range(-300, 700).toDF("doc_id")
    positions = dict(as_tuples(keys_df.select("doc_id", ring_position("doc_id"))))
    expected = reference_shard_assignment(
        positions, as_tuples(build_hash_ring(spark, 7, 3)), capacities
    )
    assert sum(shard != home_shard for _, shard, _, home_shard in expected) > 50
    assert_rows_equal(
        assign_shards(keys_df.repartition(5), 7, slack=slack, virtual_nodes=3), expected
    )


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(sizes: tuple[int, int]) -> dict[int, int]:
        return dict(
            as_tuples(
                assign_shards(spark.range(sizes[0]), sizes[1], "id").select(
                    "id", "shard"
                )
            )
        )

    baseline, with_extra_shard, with_extra_rows = run_concurrently(
        spark, get_assignments, [(60_000, 24), (60_000, 25), (60_600, 24)]
    )
    assert set(Counter(baseline.values()).values()) == {2500} and set(
        Counter(with_extra_shard.values()).values()
    ) == {2400}
    assert (
        2400
        <= sum(with_extra_shard[key] != shard for key, shard in baseline.items())
        < 1.5 * 2400
    )
    assert sum(with_extra_rows[key] != shard for key, shard in baseline.items()) < 600


def test_edge_case_rows_get_unique_slots_and_hot_key_overflows(spark, capsys):
    rows = (
        [(7, "copy")] * 3000
        + [(None, str(i)) for i in range(2500)]
        + [(i, "copy") for i in range(2000)]
    )
    rows += [(1, None), (2, ""), (-(2**63), "long " * 400_000)]
    docs_df = documents(spark, rows).withColumn("tags", create_map(lit("a"), lit(1)))
    sharded_df, rerun_df = run_concurrently(
        spark, lambda df: assign_shards(df, 5), [docs_df, docs_df.repartition(7)]
    )
    assert sharded_df.columns == [
        *docs_df.columns,
        "slot",
        "home_shard",
    ] and not has_python_operators(sharded_df, capsys)
    actual, rerun_rows = (
        df.select("doc_id", "text", "shard", "slot").collect()
        for df in (sharded_df, rerun_df)
    )
    assert_balanced_and_contiguous(actual, 5)
    assert Counter(row[:2] for row in actual) == Counter(rows) and Counter(
        actual
    ) == Counter(rerun_rows)


@pytest.mark.parametrize(("row_count", "shard_count"), [(0, 3), (2, 5), (9, 1)])
def test_handles_fewer_rows_than_shards_and_single_shard(spark, row_count, shard_count):
    rows = assign_shards(
        spark.range(row_count), shard_count, "id", virtual_nodes=2
    ).collect()
    assert len(rows) == row_count
    assert_balanced_and_contiguous(rows, shard_count)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 2, "id"),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert slots == [
            list(range(start, min(start + 100, 250))) for start in (0, 100, 200)
        ]
