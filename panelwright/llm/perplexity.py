"""Compute per-document perplexity by joining document n-grams with a sharded model of any size.

N-grams are sharded by their last two words, so one lookup request finds the weights for all orders. Requests are
shuffled in compressed packs, at a few bytes per request, and the texts are never shuffled. The model is packed once in
the same format. Each shard's load is estimated from a document sample, and hot shards are replicated across as many
tasks as needed, so a very common bigram does not cause a straggler.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, explode, expr, greatest, least, lit, sequence

from panelwright.llm.arrays import (
    limit_batch_bytes,
    groups,
    splitmix64,
    pack_integers,
    find_runs,
    unpack,
)
from panelwright.llm.ngram_model import (
    BLOCK_BYTES,
    BOUNDARY,
    FIRST_WORD,
    WEIGHT_UNIT,
    NgramModel,
    Vocabulary,
)
from panelwright.llm.tables import select_texts_with_id, store
from panelwright.operators.partitioning import partition_for_compute
from panelwright.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Model packs store weights in ``values`` and have null ``doc_ids``. Request packs store indices into ``doc_ids`` there.
_PACK_SCHEMA = "shard long, copy long, ngrams binary, values binary, doc_ids binary"
_PACK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "copy": pa.int64(),
        "ngrams": pa.binary(),
        "values": pa.binary(),
        "doc_ids": pa.binary(),
    }
)
_SUBTOTAL_SCHEMA = (
    "bucket long, doc_ids binary, weights binary, tokens binary, echoes binary"
)
_SUBTOTAL_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_ids": pa.binary(),
        "weights": pa.binary(),
        "tokens": pa.binary(),
        "echoes": pa.binary(),
    }
)
_TOTAL_SCHEMA = "doc_id long, weight long, tokens long, echoes long"
_WEIGHTS_PER_BLOCK = 1 << 20

# Fraction of documents sampled to size the tasks. It does not affect the scores.
_SIZING_SAMPLE_FRACTION = 1 / 16

# Normal text occasionally repeats a word. Allow a few repeats so that short documents are not penalized for it.
ALLOWED_REPEATS = 2

# Cap on the reported nats per token, so that a perplexity and its multiples stay finite.
MAX_NATS = 100.0


@dataclass(frozen=True)
class ShardedModel:
    """A self-contained, join-ready model whose weights are materialized in ``packs`` by shard."""

    shards: _ShardJoin
    packs: DataFrame


def shard_model(model: NgramModel, shard_size: int = 500_000) -> ShardedModel:
    """Partition a model's weights into shards of about ``shard_size`` n-grams. A task holds one shard in memory."""
    word_weights = model.weights.sparkSession.sparkContext.broadcast(model.word_weights)
    shards = _ShardJoin(
        max(1, math.ceil(model.weights.count() / shard_size)),
        model.vocabulary,
        word_weights,
    )
    return ShardedModel(
        shards, materialize(model.weights.mapInArrow(shards.pack_weights, _PACK_SCHEMA))
    )


def compute_perplexity(
    docs: DataFrame,
    model: ShardedModel,
    requests_per_task: int = 4_000_000,
    passes: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``perplexity`` and ``adjusted_perplexity`` for each document with at least one word.

    Rows that share an id are scored together. A model rates "of of of of" about as likely as prose, so the adjusted
    perplexity penalizes repetition: after the first ``ALLOWED_REPEATS``, an in-vocabulary word that repeats the
    previous word adds to the loss but not to the token count.

    Each task handles about ``requests_per_task`` lookups. The shards are processed in ``passes`` scans of the corpus,
    each using ``1 / passes`` of the shuffle space. Neither parameter affects the result.
    """
    texts = select_texts_with_id(docs)
    shards = model.shards
    sample_counts = texts.sample(_SIZING_SAMPLE_FRACTION, seed=0).mapInArrow(
        shards.count_requests, "shard long, requests long"
    )
    shard_loads = np.ones(shards.count)
    for shard, request_count in (
        sample_counts.groupBy("shard").sum("requests").collect()
    ):
        shard_loads[shard] = request_count / _SIZING_SAMPLE_FRACTION
    bucket_count = math.ceil(shard_loads.sum() / requests_per_task)

    def run_pass(shard_mask: np.ndarray) -> DataFrame:
        replica_counts = (
            np.ceil(shard_loads / requests_per_task).astype(np.int64) * shard_mask
        )
        requests = texts.mapInArrow(
            lambda batches: shards.pack_requests(batches, replica_counts), _PACK_SCHEMA
        )
        replica_count = expr(
            f"array({', '.join(map(str, replica_counts))})[int(shard)]"
        )
        weights = model.packs.where(replica_count > 0).withColumn(
            "copy", explode(sequence(lit(0), replica_count - 1))
        )
        grouped_packs = partition_for_compute(
            requests.union(weights), "shard", "copy"
        ).groupBy("shard", "copy")
        subtotals = grouped_packs.applyInArrow(
            lambda packs: shards.join(packs, bucket_count), _SUBTOTAL_SCHEMA
        )
        totals = subtotals.groupBy("bucket").applyInArrow(
            _merge_subtotals, _TOTAL_SCHEMA
        )
        return store(totals, "log-probabilities")

    pass_by_shard = np.arange(shards.count) % max(passes, 1)
    totals = functools.reduce(
        DataFrame.union,
        [run_pass(pass_by_shard == pass_id) for pass_id in np.unique(pass_by_shard)],
    )
    nats = -WEIGHT_UNIT * F.sum("weight")
    tokens = F.sum("tokens")
    adjusted_tokens = tokens - greatest(F.sum("echoes"), lit(0))
    return totals.groupBy("doc_id").agg(
        exp(nats / tokens).alias("perplexity"),
        exp(least(nats / adjusted_tokens, lit(MAX_NATS))).alias("adjusted_perplexity"),
    )


@dataclass(frozen=True)
class _ShardJoin:
    """Executor-side steps of the sharded join."""

    count: int
    vocabulary: Vocabulary
    word_weights: Broadcast

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (splitmix64(_combine_keys(ngrams[0], ngrams[1])) % self.count).astype(
            np.int64
        )

    def count_requests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        request_counts = np.zeros(self.count, np.int64)
        for block in limit_batch_bytes(batches, "text", BLOCK_BYTES):
            request_counts += np.bincount(
                self.shard_of(self.vocabulary.ngrams(block["text"])[0]),
                minlength=self.count,
            )
        yield pa.record_batch(
            [np.flatnonzero(request_counts), request_counts[request_counts > 0]],
            ["shard", "requests"],
        )

    def deal(
        self, ngrams: np.ndarray, replica_counts: np.ndarray
    ) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Yield ``(shard, packed n-grams, input indices)`` for each shard with replicas, sorted by the last two words."""
        shard_ids = self.shard_of(ngrams)
        active_indices = np.flatnonzero(replica_counts[shard_ids])
        # Gather before sorting, because one shard's n-grams fit in the CPU cache.
        for shard, group_indices in groups(shard_ids[active_indices]):
            indices = active_indices[group_indices]
            shard_ngrams = ngrams.take(indices, axis=1)
            sort_order = np.argsort(_combine_keys(shard_ngrams[0], shard_ngrams[1]))
            yield shard, _pack_ngrams(shard_ngrams.take(sort_order, axis=1)), indices[
                sort_order
            ]

    def pack_requests(
        self, batches: Iterator[pa.RecordBatch], replica_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Route by partition id so that a retried task targets the same replicas, regardless of row order.
        partition_id = TaskContext.get().partitionId()
        for block in limit_batch_bytes(batches, "text", BLOCK_BYTES):
            ngrams, row_indices = self.vocabulary.ngrams(block["text"])
            doc_ids, packs = block["doc_id"].to_numpy(), []
            for shard, packed, indices in self.deal(ngrams, replica_counts):
                shard_rows = row_indices[indices]
                doc_mask = np.bincount(shard_rows, minlength=len(block)) > 0
                doc_indices = (np.cumsum(doc_mask) - 1)[shard_rows]
                packs.append(
                    (
                        shard,
                        partition_id % replica_counts[shard],
                        packed,
                        pack_integers(doc_indices),
                        pack_integers(doc_ids[doc_mask]),
                    )
                )
            yield _to_record_batch(packs, _PACK_ARROW_SCHEMA)

    def pack_weights(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, _WEIGHTS_PER_BLOCK):
            weights = block["weight"].to_numpy()
            ngrams = np.stack(
                [block[name].to_numpy() for name in self.vocabulary.columns]
            )
            sharded = self.deal(ngrams, np.ones(self.count, np.int64))
            yield _to_record_batch(
                [
                    (shard, 0, packed, pack_integers(weights[indices]), None)
                    for shard, packed, indices in sharded
                ],
                _PACK_ARROW_SCHEMA,
            )

    def join(self, packs: pa.Table, bucket_count: int) -> pa.Table:
        """Look up the requests in one shard and return per-document subtotals, hash-bucketed by document id."""
        order = self.vocabulary.order
        rows = packs.to_pylist()
        levels = _build_trie([row for row in rows if row["doc_ids"] is None], order)

        def score_request(request: dict) -> tuple[np.ndarray, ...]:
            ngrams = _unpack_ngrams(request["ngrams"], order)
            doc_indices = unpack(request["values"])
            node = ngrams[0]
            log_probs = self.word_weights.value[ngrams[0]].astype(np.int64)
            for words, (level_keys, weights) in zip(ngrams[1:], levels, strict=True):
                lookup_keys = _combine_keys(node, words)
                positions = np.searchsorted(level_keys, lookup_keys, "right") - 1
                node = np.where(level_keys[positions] == lookup_keys, positions, 0)
                log_probs += weights[node]
            repeats = np.bincount(
                doc_indices, _excess_repeats(ngrams[1], ngrams[0])
            ).astype(np.int64)
            return (
                unpack(request["doc_ids"]),
                np.bincount(doc_indices, log_probs).astype(np.int64),
                np.bincount(doc_indices),
                repeats,
            )

        results = [score_request(row) for row in rows if row["doc_ids"] is not None]
        if not results:
            return _SUBTOTAL_ARROW_SCHEMA.empty_table()
        columns = _sum_by_key(results)
        buckets = groups(splitmix64(columns[0]) % bucket_count)
        subtotals = [
            (bucket, *(pack_integers(column[indices]) for column in columns))
            for bucket, indices in buckets
        ]
        return pa.table(_to_record_batch(subtotals, _SUBTOTAL_ARROW_SCHEMA))


def _combine_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _pack_ngrams(ngrams: np.ndarray) -> bytes:
    """Pack n-grams that are sorted by their last two words, delta-encoding those two words."""
    deltas = np.diff(ngrams[:2], prepend=0)
    return pack_integers(
        np.concatenate(
            [deltas[0], np.where(deltas[0], ngrams[1], deltas[1]), *ngrams[2:]]
        )
    )


def _unpack_ngrams(packed: bytes, order: int) -> np.ndarray:
    """Decode the output of :func:`_pack_ngrams`."""
    ngrams = unpack(packed).reshape(order, -1)
    current, previous = ngrams[:2].cumsum(axis=1)
    starts, lengths = find_runs(current)
    ngrams[:2] = current, previous - np.repeat(
        previous[starts] - ngrams[1, starts], lengths
    )
    return ngrams


def _build_trie(packs: list[dict], order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sorted keys and weights per n-gram length from 2. A key combines the parent index and the preceding word."""
    # Add an all-zero sentinel. No word has id 0, so it matches nothing and keeps every binary search in bounds.
    ngrams = np.hstack(
        [
            np.zeros((order, 1), np.int64),
            *(_unpack_ngrams(row["ngrams"], order) for row in packs),
        ]
    )
    weights = np.concatenate([[0], *(unpack(row["values"]) for row in packs)])
    node = ngrams[0]
    lengths = np.count_nonzero(ngrams, axis=0)
    levels = []
    for length, words in enumerate(ngrams[1:], 2):
        keys, node = np.unique(_combine_keys(node, words), return_inverse=True)
        levels.append(
            (keys, np.bincount(node, weights * (lengths == length)).astype(np.int64))
        )
    return levels


def _excess_repeats(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Return 1 for each repeated in-vocabulary word and ``-ALLOWED_REPEATS`` at the end of each text.

    The allowance is subtracted per text, so each duplicate row gets its own.
    """
    is_repeat = (current == previous) & (current >= FIRST_WORD)
    is_text_end = (current == BOUNDARY) & (previous != BOUNDARY)
    return is_repeat - ALLOWED_REPEATS * is_text_end


def _merge_subtotals(subtotals: pa.Table) -> pa.Table:
    parts = [
        tuple(map(unpack, row.values()))
        for row in subtotals.drop_columns("bucket").to_pylist()
    ]
    return pa.table(_sum_by_key(parts), ["doc_id", "weight", "tokens", "echoes"])


def _sum_by_key(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Group the parts by their first column and return the sorted keys and the sums of the other columns."""
    keys, *columns = map(np.concatenate, zip(*parts, strict=True))
    sort_order = np.argsort(keys)
    starts, _ = find_runs(keys[sort_order])
    return [
        keys[sort_order[starts]],
        *(np.add.reduceat(column[sort_order], starts) for column in columns),
    ]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _rebatch(batches: Iterator[pa.RecordBatch], row_count: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``row_count`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= row_count:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
