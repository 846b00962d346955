"""Assign rows to shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit hashes. A row goes to the first node clockwise from the hash of
its key. If that node's shard is full, the row overflows to the next node whose shard has spare capacity.

All rows in the *hash range* between two adjacent nodes probe the same nodes in the same order. Overflow is therefore
resolved on per-range row counts, in a table no larger than the ring, and the rows themselves are shuffled only once, to
rank them within their ranges. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.llm.tables import numbered, store
from panelwright.operators.partitioning import broadcast_if_small
from panelwright.operators.reshape import append

VIRTUAL_NODES = 512

_RING_START, _RING_END = -(2**63), 2**63 - 1


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: ColumnOrName = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard``, a contiguous zero-based ``slot`` within it, and a ``home_shard`` to every row.

    The home shard is the one a row would get if capacity were unlimited. A shard holds up to ``1 + slack`` times the
    mean row count: without slack, shard sizes differ by at most one; with slack, fewer rows overflow their home shard.
    Adding a shard or more rows causes near-minimal reassignment. The result does not depend on the row order or
    partitioning of ``df``.

    Null is treated like any other key. Rows that share a key, including duplicates, each take a slot and overflow into
    as many shards as needed. Text content and length do not affect shard assignment, so documents with identical text
    are spread over all shards. The three columns overwrite existing columns of the same name. Empty input gives empty
    output.
    """
    if shard_count < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Need at least one shard and one virtual node, and no negative slack."
        )
    ring = build_hash_ring(df.sparkSession, shard_count, virtual_nodes)
    node_count = shard_count * virtual_nodes
    hashed = df.select(struct("*").alias("row"), ring_position(key).alias("position"))
    with_node = store(_with_ring_node(hashed, ring, node_count), "ring-rows")

    row_count = with_node.count()
    ranges = ring.join(with_node.groupBy("node").count(), "node", "left").fillna(
        0, "count"
    )
    allocations = broadcast_if_small(
        _allocate_slots(ranges, shard_count, row_count + math.ceil(slack * row_count)),
        node_count + shard_count,
    )

    # Rank the rows closest to the node first, so they keep their ranks when a new node splits their range.
    sort_key = struct(bitwise_not("position"), xxhash64(col("row").cast("string")))
    assigned = numbered(with_node, "node", sort_key, "rank").join(allocations, "node")
    offset = col("rank") - col("first_rank")
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + offset)
    )
    assigned = assigned.where((offset >= 0) & (offset < col("taken")))
    return assigned.select(
        row.withField("home_shard", col("home")).alias("row")
    ).select("row.*")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`assign_shards` to a new directory ``path`` as Parquet, under ``shard=<n>/part=<m>``.

    Each part is one file of ``rows_per_file`` consecutive slots, sorted by slot, so many tasks can write one shard.
    """
    parts = df.withColumn("part", expr(f"slot DIV {int(rows_per_file)}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def ring_position(key: ColumnOrName) -> Column:
    """Return a key's position on the ring. Keys are hashed as strings, so integer width does not matter."""
    return xxhash64(as_column(key).cast("string"))


def build_hash_ring(
    spark: SparkSession, shard_count: int, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Return each virtual ``node`` with its ring position (``point``) and its shard (``home``).

    A shard's points are independent of the other shards. Node 0 is pinned to the end of the ring, so that no hash range
    wraps around.
    """
    node = col("id")
    home_shard = (node % shard_count).cast("int")
    replica = expr(f"id DIV {int(shard_count)}")
    point = when(node == 0, _RING_END).otherwise(
        xxhash64(lit("virtual node"), home_shard, replica)
    )
    return spark.range(shard_count * virtual_nodes).select(
        node.alias("node"), point.alias("point"), home_shard.alias("home")
    )


def _with_ring_node(df: DataFrame, ring: DataFrame, node_count: int) -> DataFrame:
    """Add the first ``node`` at or after each ``position``. Binning the ring turns the range join into an equi-join."""

    def to_bin(position: Column) -> Column:
        return shiftright(position, 64 - node_count.bit_length())

    position = col("position")
    start = col("start")
    end = col("point")
    ranges = ring.withColumn(
        "start",
        coalesce(lag(end).over(Window.orderBy(end, "node")) + 1, lit(_RING_START)),
    )
    ranges = broadcast_if_small(
        ranges.withColumn("cell", explode(sequence(to_bin(start), to_bin(end)))),
        3 * node_count,
    )
    joined = df.join(
        ranges, (to_bin(position) == col("cell")) & position.between(start, end)
    )
    return joined.select(*df.columns, "node")


def _allocate_slots(ranges: DataFrame, shard_count: int, capacity: int) -> DataFrame:
    """Split hash ranges into allocations, each mapping ``taken`` rows from ``first_rank`` to a ``shard`` at ``first_slot``.

    In each round, all pending rows move to the next node whose shard has spare capacity, and each shard accepts them in
    order of their range's node id. About half of the available shards fill up per round, and always at least one.
    """
    pending = col("waiting")
    target = col("target")
    free_slots = expr(f"({capacity + shard_count - 1} - home) DIV {shard_count} - load")
    available_shard = when(
        free_slots > 0,
        struct(col("home").alias("shard"), "load", free_slots.alias("room")),
    )
    reverse_ring_window = Window.orderBy(desc("point"), desc("node"))
    next_available, wraparound_available = (
        last(available_shard, ignorenulls=True).over(
            reverse_ring_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    preceding_rows = (
        F.sum(pending).over(Window.partitionBy(target["shard"]).orderBy("node"))
        - pending
    )
    allocated_rows = greatest(least(pending, target["room"] - col("ahead")), lit(0))

    ranges = ranges.withColumns({"waiting": col("count"), "load": lit(0).cast("long")})
    rounds = []
    while not rounds or not rounds[-1].where("taken < waiting").isEmpty():
        current_round = ranges.withColumn(
            "target", coalesce(next_available, wraparound_available)
        ).withColumn("ahead", preceding_rows)
        rounds.append(
            store(current_round.withColumn("taken", allocated_rows), "ring-turn")
        )
        load_deltas = (
            rounds[-1]
            .groupBy(target["shard"].alias("home"))
            .agg(F.sum("taken").alias("gained"))
        )
        ranges = rounds[-1].join(
            broadcast_if_small(load_deltas, shard_count), "home", "left"
        )
        ranges = ranges.selectExpr(
            "node",
            "point",
            "home",
            "count",
            "waiting - taken AS waiting",
            "load + zeroifnull(gained) AS load",
        )
    allocations = append(rounds).where("taken > 0")
    return allocations.selectExpr(
        "node",
        "home",
        "target.shard",
        "taken",
        "count - waiting AS first_rank",
        "target.load + ahead AS first_slot",
    )
