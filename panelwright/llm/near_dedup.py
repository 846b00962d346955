"""Near-duplicate document clustering by weighted Jaccard similarity over bags of word shingles.

1. A single scan computes each document's BagMinHash signature and splits it into LSH bands. Documents with identical
   bags are deduplicated.
2. Documents that match on a band share a bucket. Each is compared with the lowest-id document in any of its buckets,
   which resolves a group of near duplicates of any size with one comparison per member.
3. A bucket that still spans multiple clusters is ambiguous. Instead of comparing all its pairs, an exact prefix filter
   (Xiao et al., 2008) generates the candidate pairs among those documents that can reach the threshold, so no match
   is lost.

Every candidate pair is verified against the full bags. Clusters are the connected components of the verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    row_number,
    size,
    struct,
)

from panelwright.llm.arrays import (
    limit_batch_bytes,
    to_list_array,
    splitmix64,
    find_runs,
)
from panelwright.llm.bag_minhash import shingle_bags, compute_signatures
from panelwright.llm.components import connected_components
from panelwright.llm.tables import (
    select_texts_with_id,
    materialize_lookup_table,
    store,
    filter_by_ids,
)
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

_BLOCK_BYTES = 1 << 20

# Tolerance applied to bounds so that floating-point rounding never excludes a pair exactly at the threshold.
_SLACK = 1e-6


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``keep`` (true for that id) for every row.

    Two documents match if their weighted Jaccard similarity, the sum of their minimum shingle counts divided by the sum
    of their maximum counts, is at least ``threshold``. The default banding has a false negative rate of three per
    million pairs at similarity 0.8, and less above that. Case and whitespace type are ignored. A text with fewer than
    ``shingle_words`` words only matches texts with the same words, so all null and empty texts form one cluster. Rows
    with the same id are treated as one document. Rows with a null id are not clustered: they get a null ``class_id``
    and are kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_texts_with_id(docs)
    sketches = store(_sketches(texts, shingle_words, bands, band_size), "minhash-bands")
    sketches = sketches.join(
        _find_group_leaders(sketches, "fingerprint"), "fingerprint", "left"
    )
    duplicates = sketches.where("doc_id != leader").select("doc_id", "leader")

    doc_buckets = sketches.where("leader IS NULL OR doc_id = leader").select(
        "doc_id", explode("bands").alias("bucket")
    )
    bucket_members = store(
        doc_buckets.join(_find_group_leaders(doc_buckets, "bucket"), "bucket"),
        "minhash-buckets",
    )
    pairs = store(
        bucket_members.groupBy("doc_id").agg(F.min("leader").alias("other_id")),
        "minhash-pairs",
    )
    bags = store(
        _build_shingle_sets(filter_by_ids(texts, pairs), shingle_words), "shingle-bags"
    )

    roots = connected_components(
        _verified(pairs.where("doc_id != other_id"), bags, threshold)
    )
    roots = _resolve_ambiguous_buckets(bucket_members, bags, roots, threshold)
    clusters = _with_class_id(
        docs.select(col("doc_id").cast("long")),
        connected_components(_link_exact_duplicates(roots, duplicates)),
    )
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def _find_group_leaders(
    rows: DataFrame, key: str, member_col: str = "doc_id"
) -> DataFrame:
    """Return each ``key`` that has multiple distinct ``member_col`` values, with the smallest as ``leader``."""
    min_max = rows.groupBy(key).agg(
        F.min(member_col).alias("leader"), F.max(member_col).alias("last")
    )
    return materialize_lookup_table(
        min_max.where("leader < last").drop("last"), "leaders"
    )


def _sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Compute each document's LSH band hashes and a 128-bit fingerprint of its full bag."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", _BLOCK_BYTES):
            bags = shingle_bags(batch["text"], shingle_words)
            band_values = compute_signatures(
                bags, len(batch), bands * band_size
            ).reshape(-1, band_size)
            band_hashes = np.tile(np.arange(bands, dtype=np.uint64), len(batch))
            for minhashes in band_values.T:
                band_hashes = splitmix64(band_hashes + minhashes)
            weighted_elements = np.column_stack(
                [bags.element, bags.weight.view(np.uint64)]
            )
            fingerprints = [
                xxhash.xxh3_128_digest(bag)
                for bag in np.split(weighted_elements, find_runs(bags.row)[0][1:])
            ]
            band_lists = to_list_array(
                band_hashes.view(np.int64), np.full(len(batch), bands)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": fingerprints,
                    "bands": band_lists,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, fingerprint binary, bands array<long>"
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Encode each document's bag as a set with one element per shingle occurrence."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", _BLOCK_BYTES):
            bags = shingle_bags(batch["text"], shingle_words)
            sizes = np.add.reduceat(bags.weight, find_runs(bags.row)[0])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": to_list_array(bags.numbered(), sizes),
                }
            )

    return texts.mapInArrow(encode_batches, "doc_id long, bag array<long>")


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(doc_id, other_id)`` pairs whose weighted Jaccard similarity is at least ``threshold``."""
    joined = pairs.join(bags.toDF("other_id", "other_bag"), "other_id").join(
        bags, "doc_id"
    )
    overlap = size(array_intersect("bag", "other_bag"))
    total_size = size("bag") + size("other_bag")
    return joined.where(
        overlap * (1 + threshold) >= threshold * total_size - _SLACK
    ).select("doc_id", "other_id")


def _with_class_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _link_exact_duplicates(roots: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add an edge from each exact duplicate directly to the cluster root of its original."""
    return roots.union(
        _with_class_id(duplicates.toDF("node", "doc_id"), roots).select(
            "node", "class_id"
        )
    )


def _resolve_ambiguous_buckets(
    bucket_members: DataFrame, bags: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Merge clusters by finding all cross-cluster matches among documents in ambiguous buckets."""
    bucket_members = _with_class_id(bucket_members, roots)
    ambiguous_ids = bucket_members.join(
        _find_group_leaders(bucket_members, "bucket", "class_id"), "bucket", "left_semi"
    )[["doc_id"]].distinct()
    prefixes = store(
        _build_filter_prefixes(filter_by_ids(bags, ambiguous_ids), threshold),
        "shingle-prefixes",
    )
    # Merge around hub documents first so that few cross-cluster pairs remain for the exhaustive pass.
    for find_candidates in (_find_hub_pairs, _find_cross_class_pairs):
        pairs = store(
            find_candidates(_with_class_id(prefixes, roots))
            .select("doc_id", "other_id")
            .distinct(),
            "minhash-pairs",
        )
        if pairs.isEmpty():
            continue
        candidate_ids = pairs.select(
            explode(array("doc_id", "other_id")).alias("doc_id")
        )
        roots = connected_components(
            roots.union(_verified(pairs, filter_by_ids(bags, candidate_ids), threshold))
        )
    return roots


def _build_filter_prefixes(bags: DataFrame, threshold: float) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a similar document.

    If a shingle is the rarest shared one, the overlap is limited to it and the shingles after it in rarest-first order.
    This gives ``max_partner``, an upper bound on the other document's size. Shingles that occur in only one document
    are excluded, which usually leaves the prefix empty.
    """
    shingles = bags.select(
        "doc_id", size("bag").alias("size"), explode("bag").alias("shingle")
    )
    shared_shingles = shingles.join(
        materialize_lookup_table(
            shingles.groupBy("shingle").count().where("count > 1"), "shingles"
        ),
        "shingle",
    )
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    )
    max_partner_size = floor(max_overlap * (1 + threshold) / threshold + _SLACK) - col(
        "size"
    )
    ranked = shared_shingles.select(
        "doc_id", "size", "shingle", max_partner_size.alias("max_partner")
    )
    return ranked.where(col("max_partner") >= threshold * col("size") - _SLACK)


def _filter_indexing_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefix rows that can match a document of equal or larger size. One side of every matching pair qualifies."""
    return prefixes.where("max_partner >= size").selectExpr(
        "shingle",
        "doc_id AS other_id",
        "class_id AS other_class",
        "size AS other_size",
        "max_partner AS other_max",
    )


_MAY_LINK = (
    "class_id != other_class AND size <= other_max AND other_size <= max_partner"
)


def _find_hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair documents with each shingle's hub, the document with the smallest fraction of distinctive content."""
    hub = struct(
        expr("other_max / other_size"),
        "other_id",
        "other_class",
        "other_size",
        "other_max",
    )
    hubs = (
        _filter_indexing_prefixes(prefixes)
        .groupBy("shingle")
        .agg(F.max(hub).alias("hub"))
        .select("shingle", "hub.*")
    )
    return prefixes.join(materialize_lookup_table(hubs, "hubs"), "shingle").where(
        _MAY_LINK
    )


def _find_cross_class_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-cluster candidate pairs. Filtering by cluster first avoids generating within-cluster pairs."""
    index_prefixes = _filter_indexing_prefixes(prefixes)
    cluster_bounds = index_prefixes.groupBy("shingle", "other_class").agg(
        F.min("other_size").alias("other_size"), F.max("other_max").alias("other_max")
    )
    cluster_bounds = materialize_lookup_table(cluster_bounds, "shingle-classes")
    candidates = (
        prefixes.join(cluster_bounds, "shingle")
        .where(_MAY_LINK)
        .drop("other_size", "other_max")
    )
    return (
        candidates.join(index_prefixes, ["shingle", "other_class"])
        .where(_MAY_LINK)
        .where("other_size <= size")
    )
