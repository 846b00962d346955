"""Merkle manifest for a dataset: a single root that commits to every row, plus a short inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the per-source roots (*subroots*). A tree's leaves
are split into aligned partitions, each forming a subtree. The upper levels are built by a butterfly exchange: in round
``r``, partitions whose indices differ only in digit ``r`` exchange their current roots, record them as siblings, and
compute the same parent hash. After the last round, every partition has the root and the upper part of its own proof,
so no top-down pass is needed.

All digests are lowercase hex SHA-256. A parent is the digest of its children's concatenated hex digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.llm.tables import materialize_lookup_table, numbered, store

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, from leaf to root. Each step lists the left and right siblings of the path node.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    strings = [as_column(field).cast("string") for field in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    ]
    return _concat_digest(*[coalesce(field, lit("-")) for field in length_prefixed])


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only for the committed leaf."""
    return aggregate(
        proof,
        as_column(leaf),
        lambda node, step: _concat_digest(step["before"], node, step["after"]),
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Hash all siblings in a proof, level by level and left to right."""
    return _concat_digest(
        flatten(transform(proof, lambda step: concat(step["before"], step["after"])))
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS,
    fanout: int = 16,
    partition_levels: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build a Merkle manifest with one row per input row.

    The output has ``doc_id``, ``source``, the passthrough columns in ``carry``, ``position``, ``leaf``, ``subroot``,
    ``root`` and ``proof``. Manifest columns overwrite passthrough columns with the same name.

    Within a source, leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Duplicate rows each get
    their own leaf. Each group of ``fanout`` consecutive nodes is hashed into a parent until one node remains; a smaller
    final group is hashed too, even if it has only one node. If a source has a single leaf, that leaf is its subroot.
    Subroots are sorted bytewise by source, nulls first.

    Texts of any length are hashed in full on the map side, so only their digests are shuffled. Each partition holds
    ``fanout ** partition_levels`` leaves, so source size is not limited; the partition size does not affect the result.
    Empty input produces an empty manifest.
    """
    if fanout < 2 or partition_levels < 1:
        raise ValueError(
            "Need a fanout of two or more, and at least one level in a partition."
        )
    row = struct(*map(as_column, dict.fromkeys(["doc_id", "source", *carry])))
    leaves = docs.select(
        col("source").cast("string"), "doc_id", leaf_digest(fields), row
    )
    source_trees = _MerkleForest.grow(leaves, fanout, partition_levels)

    subroots = source_trees.holders.where("part = 0").select(
        lit(""), col("tree")[0], "node", "tree"
    )
    top_tree = _MerkleForest.grow(subroots, fanout, partition_levels)
    top_proofs = store(
        top_tree.proofs(top_tree.holders).selectExpr(
            "row AS tree", "node AS root", "proof AS top_proof"
        ),
        "top-proofs",
    )

    partition_roots = (
        source_trees.holders.join(top_proofs, "tree")
        .withColumn("proof", concat("proof", "top_proof"))
        .drop("top_proof")
    )
    leaf_proofs = source_trees.proofs(partition_roots).withColumnRenamed(
        "node", "subroot"
    )
    row = col("row")
    for name in ("position", "leaf", "subroot", "root", "proof"):
        row = row.withField(name, col(name))
    return leaf_proofs.select(row.alias("row")).select("row.*")


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Return ``doc_id`` and ``verified`` per row: whether its current content has a valid inclusion proof for ``root``.

    Only ``root`` needs to be trusted. ``docs`` may be any subset of the dataset, in any order.
    """
    valid_leaves = materialize_lookup_table(
        manifest.where(compute_root_from_proof("leaf") == root)
        .select("leaf")
        .distinct(),
        "proven-leaves",
    )
    doc_digests = docs.select("doc_id", leaf_digest(fields).alias("found"))
    joined = doc_digests.join(valid_leaves, col("found") == col("leaf"), "left")
    return joined.select("doc_id", col("leaf").isNotNull().alias("verified"))


def _concat_digest(*parts: Column) -> Column:
    """Hash the concatenation of the given strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def _step(nodes: Column, index: Column, fanout: int) -> Column:
    """Build the proof step for the node at 0-based ``index``. ``nodes`` must start on a sibling group boundary."""
    offset = index % fanout
    before = F.slice(nodes, index - offset + 1, offset)
    after = F.slice(nodes, index + 2, fanout - 1 - offset)
    return struct(before.alias("before"), after.alias("after"))


@dataclass(frozen=True)
class _MerkleForest:
    """A collection of Merkle trees, stored as two DataFrames keyed by ``tree`` and ``part``.

    ``partitions`` contains each partition's ``members``, its ``height`` and the nodes at each level. ``holders``
    contains the tree root as ``node`` and the ``proof`` from the partition to that root. The tree name is wrapped in an
    array to make it a null-safe join key.
    """

    partitions: DataFrame
    holders: DataFrame
    fanout: int
    levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, fanout: int, levels: int) -> _MerkleForest:
        """Build a forest from four positional columns: tree name, sort key, leaf digest and caller-defined payload."""
        leaves = store(leaves.toDF("tree", "order", "leaf", "row"), "merkle-leaves")
        partition_size = fanout**levels
        ranked = numbered(leaves, "tree", struct("order", "leaf"), "position")
        ranked = store(
            ranked.drop("order").withColumn("tree", array("tree")), "merkle-positions"
        )
        members = sort_array(collect_list(struct("position", "leaf", "row"))).alias(
            "members"
        )
        partitions = ranked.groupBy(
            "tree", expr(f"position DIV {partition_size}").alias("part")
        ).agg(members)
        partitions = _build_partition_levels(partitions, fanout, levels)

        partition_counts = store(
            ranked.groupBy("tree").agg(
                expr(f"max(position) DIV {partition_size} + 1 AS parts")
            ),
            "merkle-widths",
        )
        root = col(f"level_{levels}")[0].alias("node")
        empty_proof = array().cast(PROOF_SCHEMA).alias("proof")
        partition_roots = partitions.select("tree", "part", root, empty_proof).join(
            partition_counts, "tree"
        )
        stride = 1
        max_partitions = partition_counts.agg(F.max("parts")).first()[0] or 0
        while stride < max_partitions:
            partition_roots = _butterfly_exchange(partition_roots, stride, fanout)
            stride = stride * fanout
        return cls(partitions, store(partition_roots, "merkle-roots"), fanout, levels)

    def proofs(self, partition_roots: DataFrame) -> DataFrame:
        """Return each leaf's ``position``, ``leaf``, ``row``, ``partition_roots`` columns and full ``proof``."""
        steps = [
            _step(
                col(f"level_{level}"),
                expr(f"int(index DIV {self.fanout**level})"),
                self.fanout,
            )
            for level in range(self.levels)
        ]
        proof = concat(F.slice(array(*steps), 1, col("height")), "proof").alias("proof")
        leaves = self.partitions.join(partition_roots, ["tree", "part"])
        leaves = leaves.select("*", posexplode("members").alias("index", "member"))
        return leaves.select("member.*", *partition_roots.drop("proof").columns, proof)


def _build_partition_levels(
    partitions: DataFrame, fanout: int, levels: int
) -> DataFrame:
    """Hash each partition up to its subtree root. ``height`` can be below ``levels`` only in single-partition trees."""
    last_position = element_at("members", -1)["position"]
    height = sum(
        (last_position >= fanout**level).cast("int") for level in range(levels)
    )
    partitions = partitions.withColumns(
        {"height": height, "level_0": col("members.leaf")}
    )

    def compute_parents(nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(fanout))
        return transform(
            starts, lambda start: _concat_digest(F.slice(nodes, start, fanout))
        )

    for level in range(levels):
        nodes = col(f"level_{level}")
        next_level = when(col("height") > level, compute_parents(nodes)).otherwise(
            nodes
        )
        partitions = partitions.withColumn(f"level_{level + 1}", next_level)
    return partitions


def _butterfly_exchange(
    partition_roots: DataFrame, stride: int, fanout: int
) -> DataFrame:
    """Run one butterfly round: partitions ``stride`` apart exchange their roots and compute the common parent.

    A tree's last subtree may be incomplete, which would leave groups in later rounds without its root. Its empty slots
    are therefore padded with placeholder partitions that have no leaves and only forward roots. Trees that are already
    complete pass through unchanged.
    """
    part = col("part")
    n_parts = col("parts")
    slot = col("seat")
    nodes = col("partners.node")
    group_start = expr(f"part - part DIV {stride} % {fanout} * {stride} AS first")
    siblings = sort_array(collect_list(struct("part", "node", "proof"))).alias(
        "partners"
    )
    groups = partition_roots.groupBy("tree", "parts", group_start).agg(siblings)
    groups = groups.withColumn(
        "node", when(n_parts > stride, _concat_digest(nodes)).otherwise(nodes[0])
    )
    slots = groups.withColumn("seat", explode(sequence(lit(0), lit(fanout - 1))))
    slots = slots.withColumn("part", col("first") + slot.cast("long") * stride)
    prev_proof = get("partners", slot)["proof"]
    proof = when(
        n_parts > stride, concat(prev_proof, array(_step(nodes, slot, fanout)))
    ).otherwise(prev_proof)
    is_needed = (part < n_parts) | (n_parts > stride * fanout)
    return slots.where(is_needed).select(
        "tree", "part", "node", proof.alias("proof"), "parts"
    )
