"""Build a prefix trie of conversations and measure the savings from computing each shared prefix only once.

The trie is built bottom-up. At each depth, the conversations that end there are merged with the nodes carried up from
the level below. Entries with the same prefix form one node, whose totals are then final. The node's last turn is
stripped, and it is carried up as a child of the node above. Nodes are thus built and aggregated in a single pass.

One shuffle per depth would be slow for long conversations, so each small subtree is built through all its depths within
one task. Spark then merges its root into the *hot* (high row count) prefix above it using map-side aggregation, and the
process repeats on the much smaller remaining table. No task ever receives a hot subtree.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from panelwright.functions.draws import random_uniform
from panelwright.llm.arrays import (
    groups,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from panelwright.llm.tables import materialize_lookup_table, numbered, store
from panelwright.operators.partitioning import deal, get_shuffle_partitions
from panelwright.operators.reshape import append
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

# A path lists the nodes from the root down, each with the token count of its last turn.
_PATH_SCHEMA = "array<struct<node: binary, tokens: long>>"
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS)
_SUBTREE_NODE_SCHEMA = f"node binary, parent binary, {', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, path {_PATH_SCHEMA}"

# Approximate number of rows sampled per prefix to decide whether it is hot. Sampling never affects the result.
_SAMPLED_ROWS = 32

_TURNS_PER_TASK = 250_000
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that start with its prefix. Each node has a 128-bit id (``node``), its
    parent's id (``parent``), its smallest member (``conv_id``), its ``depth``, its parent's smallest member
    (``parent_conv_id``), and member and child counts (``n_convs``, ``n_children``). Two columns aggregate over the
    subtree, including the node itself: ``n_leaves`` counts the leaves, and ``saved_tokens`` sums each node's last-turn
    tokens times ``n_convs - 1``. A node's last turn is turn number ``depth`` of ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

        The ids are serialized in parallel into chunks of bounded size, which are then streamed through the hash.
        """
        ids_csv = concat_ws(
            ",", sort_array(collect_list("conv_id")).cast("array<string>")
        ).cast("binary")
        ranked = numbered(self.ends, "node", col("conv_id"), "rank")
        chunks = ranked.groupBy(
            "node", expr(f"rank DIV {_IDS_PER_CHUNK} AS piece")
        ).agg(ids_csv.alias("ids"))
        chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        digests = chunks.mapInArrow(
            _hash_node_members, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = octet_length,
    subtree_rows: int = 512,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. Two turns are equal if their role and text match.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``count_tokens``
    measures the length of a text, by default in UTF-8 bytes. ``subtree_rows`` sets the size of the subtrees built
    within a task and does not affect the result.

    A null role or text is treated as empty. A null ``turn`` sorts first, and ties are broken by a content hash.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    Texts of any length are hashed before the shuffle, so a conversation takes a few dozen bytes per turn. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    if subtree_rows < 1:
        raise ValueError("A subtree must be allowed at least one row.")
    paths = store(
        _build_paths(turns, conversations, count_tokens), "conversation-paths"
    )
    initial_totals = paths.withColumns(
        {name: lit(int(name == "n_convs")) for name in _TOTAL_COLUMNS}
    )
    frontier, layers = _merged(initial_totals), []
    while not layers or not frontier.isEmpty():
        turn_count = frontier.agg(F.sum(size("path"))).first()[0] or 0
        task_count = max(
            get_shuffle_partitions(frontier), math.ceil(turn_count / _TURNS_PER_TASK)
        )
        with_root_depth = _with_subtree_root_depth(frontier, subtree_rows)
        subtree_root = get("path", "top")["node"]
        assigned = with_root_depth.where(subtree_root.isNotNull()).withColumn(
            "task", pmod(xxhash64(subtree_root), lit(task_count))
        )
        layers.append(
            store(
                deal(assigned, "task", task_count).applyInArrow(
                    _build_subtree_nodes, _SUBTREE_NODE_SCHEMA
                ),
                "trie-nodes",
            )
        )
        carried_roots = (
            layers[-1].where(size("path") > 0).withColumn("n_children", lit(1))
        )
        frontier = _merged(
            append([carried_roots, with_root_depth.where(subtree_root.isNull())])
        )
    ends = store(
        paths.select("conv_id", element_at("path", -1)["node"].alias("node")),
        "conversation-ends",
    )
    return PrefixTrie(_resolve_subtree_parents(layers), ends)


def _build_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Build each conversation's ``path``. A node id is the cumulative XOR of the hashes of each turn and its depth."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    hash_columns = ("high", "low")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    hashes = [xxhash64(lit(name), role, text).alias(name) for name in hash_columns]
    steps = turns.select(
        conv_id, "turn", *hashes, zeroifnull(count_tokens(text)).alias("tokens")
    )
    turn_window = Window.partitionBy("conv_id").orderBy("turn", *hash_columns)
    steps = steps.dropna(subset="conv_id").withColumn(
        "depth", row_number().over(turn_window)
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hex_parts = [
        lpad(F.hex(bit_xor(xxhash64("depth", name)).over(cumulative_window)), 16, "0")
        for name in hash_columns
    ]
    steps = steps.select(
        "conv_id", "depth", struct(unhex(concat(*hex_parts)), "tokens").alias("step")
    )
    path = sort_array(collect_list(struct("depth", "step")))["step"].cast(_PATH_SCHEMA)
    paths = steps.groupBy("conv_id").agg(path.alias("path"))
    if conversations is not None:
        paths = paths.join(
            conversations.select(conv_id).dropna().distinct(), "conv_id", "full"
        )
    root = array(struct(lit(bytes(16)), lit(0))).cast(_PATH_SCHEMA)
    return paths.withColumn("path", coalesce(concat(root, "path"), root))


def _merged(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per path, summing the partial totals. The smallest ``conv_id`` identifies the row."""
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
    ]
    return store(rows.groupBy("path").agg(*aggregations), "trie-frontier")


def _with_subtree_root_depth(frontier: DataFrame, subtree_rows: int) -> DataFrame:
    """Add ``top``, the depth of the first node on each path that is not hot. It may be past the end of the path."""
    hot_threshold = min(subtree_rows, _SAMPLED_ROWS)
    node = explode("path.node").alias("node")
    sample = frontier.where(
        random_uniform(["conv_id"], "crowded prefixes") < hot_threshold / subtree_rows
    )
    hot_nodes = materialize_lookup_table(
        sample.select(node).groupBy("node").count().where(col("count") > hot_threshold),
        "crowded-nodes",
    )
    root_depths = (
        frontier.select("conv_id", node)
        .join(hot_nodes, "node", "left_semi")
        .groupBy("conv_id")
        .count()
    )
    with_root_depth = frontier.join(root_depths, "conv_id", "left").withColumn(
        "top", zeroifnull("count").cast("int")
    )
    return store(with_root_depth.drop("count"), "trie-subtrees")


def _build_subtree_nodes(rows: pa.Table) -> pa.Table:
    """Build the nodes of complete subtrees. A subtree root has its parent's ``path`` instead of ``parent_conv_id``."""
    paths = rows["path"].combine_chunks()
    root_depths = rows["top"].to_numpy()
    steps = paths.flatten()
    lengths = paths.value_lengths().to_numpy()
    node_ids = steps.field("node")
    tokens = steps.field("tokens").to_numpy()
    offsets = lengths_to_offsets(lengths)
    node_codes = node_ids.dictionary_encode().indices.to_numpy()

    # Each matrix column is one entry: the index of a row whose path contains it, its smallest conv_id, then its totals.
    input_entries = np.stack(
        [
            np.arange(len(rows)),
            *(rows[name].to_numpy() for name in ("conv_id", *_TOTAL_COLUMNS)),
        ]
    )
    rows_by_end_depth = dict(groups(lengths - 1))
    carried_entries = input_entries[:, :0]
    levels = []
    for depth in range(lengths.max() - 1, root_depths.min() - 1, -1):
        entries = np.hstack(
            [carried_entries, input_entries[:, rows_by_end_depth.get(depth, [])]]
        )
        entry_codes = node_codes[offsets[entries[0]] + depth]
        sort_order = np.lexsort([entries[1], entry_codes])
        run_starts, _ = find_runs(entry_codes[sort_order])
        row_indices, min_conv_ids = entries[:2, sort_order[run_starts]]
        n_convs, n_children, n_leaves, saved_tokens = np.add.reduceat(
            entries[2:, sort_order], run_starts, axis=1
        )
        saved_tokens += (n_convs - 1) * tokens[offsets[row_indices] + depth]
        nodes = np.stack(
            [
                row_indices,
                min_conv_ids,
                n_convs,
                n_children,
                np.maximum(n_leaves, 1),
                saved_tokens,
                np.full(len(row_indices), depth),
            ]
        )
        levels.append(nodes)
        carried_entries = nodes[:-1, root_depths[row_indices] < depth]
        carried_entries[3] = 1

    row_indices, min_conv_ids, *totals, depth = np.hstack(levels)
    step_indices = offsets[row_indices] + depth
    is_subtree_root = depth == root_depths[row_indices]
    min_conv_id_by_code = np.zeros(len(node_codes), np.int64)
    min_conv_id_by_code[node_codes[step_indices]] = min_conv_ids
    parent_path_lengths = np.where(is_subtree_root, depth, 0)
    id_columns = {
        "node": node_ids.take(step_indices),
        "parent": node_ids.take(pa.array(step_indices - 1, mask=depth == 0)),
    }
    numeric_arrays = [
        min_conv_ids,
        depth,
        pa.array(
            min_conv_id_by_code[node_codes[step_indices - 1]], mask=is_subtree_root
        ),
        *totals,
    ]
    parent_paths = to_list_array(
        steps.take(concat_ranges(offsets[row_indices], parent_path_lengths)),
        parent_path_lengths,
    )
    return pa.table(
        id_columns
        | dict(zip(_NUMERIC_COLUMNS, numeric_arrays, strict=True))
        | {"path": parent_paths}
    )


def _resolve_subtree_parents(layers: list[DataFrame]) -> DataFrame:
    """Union all layers and look up each subtree root's ``parent_conv_id`` in the later ones, which hold only hot nodes."""
    nodes = append(layers).drop("path")
    if len(layers) == 1:
        return nodes
    parents = materialize_lookup_table(
        append(layers[1:]).selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        "parents",
    )
    subtree_roots = (
        nodes.where("parent_conv_id IS NULL")
        .drop("parent_conv_id")
        .join(parents, "parent", "left")
    )
    return nodes.where("parent_conv_id IS NOT NULL").unionByName(subtree_roots)


def _hash_node_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's digest from ``(node, piece, ids)`` rows, which must be sorted by node and piece."""

    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256()
        for _, chunk_index, ids in chunks:
            hasher.update(b"," + ids if chunk_index else ids)
        return hasher.hexdigest()

    rows = itertools.chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    digests = (
        (node, hash_chunks(chunks))
        for node, chunks in itertools.groupby(rows, operator.itemgetter(0))
    )
    while digest_batch := dict(itertools.islice(digests, _IDS_PER_CHUNK)):
        yield pa.record_batch(
            {"node": list(digest_batch), "ends_sha256": list(digest_batch.values())}
        )
