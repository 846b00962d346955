"""Test MaxScore top-k search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from panelwright.llm.max_score import ShardIndex, quantize, top_k
from panelwright.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import INF, NAN, assert_rows_equal


def reference_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("density", "largest"), [(1, 30), (0.05, 30), (1, 1), (1, 2**28)]
)
def test_shard_search_is_exact_for_dense_sparse_tied_and_large_vectors(
    density, largest
):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (5000, 24)) * (
        rng.random((5000, 24)) < density
    )
    _, rows, scores = ShardIndex(vectors).search(vectors[:40], 7)
    exact_scores = vectors[:40] @ vectors.T
    expected = np.argsort(-exact_scores, axis=1, kind="stable")[:, :7]
    assert (rows == expected.ravel()).all() and (
        scores == np.take_along_axis(exact_scores, expected, 1).ravel()
    ).all()


@pytest.mark.parametrize(
    ("k", "sizes"), [(5, {"shard_rows": 70, "block_queries": 9}), (1000, {})]
)
def test_top_k_is_exact_across_shards_and_ignores_invalid_vectors(spark, k, sizes):
    rng = np.random.default_rng(1)
    valid_vectors = dict(
        enumerate(
            [
                *rng.integers(-9, 9, (200, 6)).tolist(),
                *[[5] * 6] * 100,
                [],
                [7],
                [0] * 9,
            ],
            -50,
        )
    )
    float_rows = [
        (vec_id, [(component + 0.5) / 64 for component in vector])
        for vec_id, vector in valid_vectors.items()
    ]
    large_vectors = {
        901: [5e6, *[0.0] * 63],
        902: [1.0, -1e9],
        903: [*[0.0] * 20, 2.0**100],
        910: [-5e6, 3.0],
    }
    valid_vectors |= {
        vec_id: [int(64 * component) for component in vector]
        for vec_id, vector in large_vectors.items()
    }
    float_rows = [*float_rows, *large_vectors.items()]
    invalid_vectors = [None, [1.0, None], [NAN], [INF], [-INF, 1.0]]
    rows = [
        *float_rows,
        *float_rows[:20],
        *zip(range(1000, 2000, 10), invalid_vectors),
        (None, [1.0]),
    ]
    embeddings = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors = with_clashing_columns(
        embeddings.withColumn("vector", quantize(col("embedding"), 64))
    )
    actual = top_k(vectors.where("vec_id % 10 = 0"), vectors, k, **sizes)
    assert_rows_equal(
        actual,
        reference_top_k(
            valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 10 == 0], k
        ),
    )


@pytest.mark.parametrize(("density", "most"), [(1, 0.8), (0.05, 0.05)])
def test_search_prunes_postings_of_non_essential_terms(density, most):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(0, 8, (16_000, 64))) * (
        rng.random((16_000, 64)) < density
    )
    index = ShardIndex(vectors)
    index.search(vectors[:50], 20)
    assert 0 < index.postings_read < most * 50 * vectors.size


def test_large_products_are_exact_and_overflow_raises_only_for_returned_scores(spark):
    rows = [
        (0, [2**62, 2**62, 1]),
        (1, [2**62 + 1, -(2**62), 5]),
        (2, [-(2**62), 0, 0]),
        (3, [0, 0, -9]),
    ]
    vectors = create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    assert_rows_equal(
        top_k(vectors.where("vec_id = 0"), vectors, 2),
        [(0, 1, 1, 2**62 + 5), (0, 2, 3, -9)],
    )
    with pytest.raises(
        SparkRuntimeException, match="score of 2 for query 0 does not fit"
    ):
        top_k(vectors.where("vec_id = 0"), vectors, 3).collect()
