"""Test MinHash signatures, connected components and near-duplicate clusters against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from panelwright.llm import near_dedup
from panelwright.llm.bag_minhash import WeightedBags, compute_signatures
from panelwright.llm.components import connected_components
from panelwright.llm.near_dedup import cluster_near_duplicates
from panelwright.session import create_small_dataframe
from tests.llm.support import documents, random_words
from tests.support import assert_rows_equal


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    bags, inverted_index = {}, {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
        for shingle in bags[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    overlaps = Counter()
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    for shingle, doc_ids in inverted_index.items():
        for a, b in itertools.combinations(doc_ids, 2):
            overlaps[a, b] += min(bags[a][shingle], bags[b][shingle])
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 9 * overlap >= 4 * (sizes[a] + sizes[b])
    ]
    return reference_connected_components(texts, edges)


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for replacement in random_words(seed + 10**6, n_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def edge_case_corpus() -> dict[int, str]:
    """Build a corpus of hard cases for near-duplicate detection.

    It contains groups near the similarity threshold, a transitive chain, texts with a shared passage, and texts that
    differ only in repetition count.
    """
    texts = [
        apply_random_edits(random_words(group, 200), 100 * group + i, i % 7)
        for group in range(4)
        for i in range(30)
    ]
    texts += [random_words(50, 600)[8 * step : 8 * step + 100] for step in range(25)]
    texts += [
        random_words(60, 100) + random_words(200 + n_extra, n_extra)
        for n_extra in range(6, 60, 2)
    ]
    texts += [random_words(70, 6) * repeats for repeats in (5, 20, 22, 60)]
    texts += [
        random_words(80, 104),
        random_words(80, 84),
        random_words(81, 104),
        random_words(81, 83),
    ]
    random.Random(1).shuffle(texts)
    return {doc_id - 20: " ".join(words) for doc_id, words in enumerate(texts)}


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 9, [1] * 6 + [0] * 3),
        ([5], [4]),
        ([1, 7, 100], [3, 2, 61]),
        ([10**6, 1], [7 * 10**5, 10**5]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    n_trials = 150
    n_hashes = 64
    rng = np.random.default_rng(3)
    elements = rng.integers(2**63, size=(n_trials, len(first)), dtype=np.uint64)

    def make_signatures(weights: list[int]) -> np.ndarray:
        rows, columns = np.nonzero(np.tile(weights, (n_trials, 1)))
        return compute_signatures(
            WeightedBags(rows, elements[rows, columns], np.array(weights)[columns]),
            n_trials,
            n_hashes,
        )

    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (make_signatures(first) == make_signatures(second)).mean(axis=1)
    variance = expected * (1 - expected) / n_hashes
    assert estimates.mean() == pytest.approx(
        expected, abs=4 * (variance / n_trials) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.4)


def test_signature_is_independent_of_other_rows_in_batch():
    rng = np.random.default_rng(4)
    rows = np.repeat(np.arange(4), [1, 3, 40, 30_000])
    bags = WeightedBags(
        rows,
        rng.integers(2**63, size=len(rows), dtype=np.uint64),
        rng.geometric(0.3, len(rows)),
    )
    for row, batched_signature in enumerate(compute_signatures(bags, 4, 160)):
        single_bag = WeightedBags(*(column[rows == row] for column in bags))
        assert (
            compute_signatures(single_bag._replace(row=single_bag.row * 0), 1, 160)[0]
            == batched_signature
        ).all()


def test_connected_components_handles_path_star_and_duplicate_edges(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(450, 550)),
        (70, 71),
        (71, 70),
        (90, 90),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(
        connected_components(create_small_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_clusters_match_all_pairs_reference(spark):
    long_doc = random_words(90, 200_000)
    edge_cases = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, 1, 50)),
    ]
    texts = edge_case_corpus() | dict(enumerate(edge_cases, 1000))
    rows = [*texts.items(), (5, texts[5]), (None, texts[5])]
    clusters = reference_duplicate_clusters(texts) | {None: None}
    expected = [
        (doc_id, clusters[doc_id], clusters[doc_id] == doc_id) for doc_id, _ in rows
    ]
    assert_rows_equal(cluster_near_duplicates(documents(spark, rows)), expected)


def test_clusters_match_reference_when_all_documents_share_one_lsh_bucket(
    spark, monkeypatch
):
    original_sketches = near_dedup._sketches
    single_bucket_exprs = ["doc_id", "fingerprint", "array(0L) AS bands"]
    monkeypatch.setattr(
        near_dedup,
        "_sketches",
        lambda *args: original_sketches(*args).selectExpr(*single_bucket_exprs),
    )
    texts = edge_case_corpus()
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts.items())).drop("keep"),
        reference_duplicate_clusters(texts).items(),
    )


def test_template_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original_verified = near_dedup._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    # Each page has the template's 96 shingles plus 13 to 16 unique ones, so similarities range from 0.75 to 0.79.
    unique_words = {
        page: [f"page{page}word{i}" for i in range(13 + page % 4)]
        for page in range(3000)
    }
    pages = [
        (page, " ".join(random_words(7, 100) + words))
        for page, words in unique_words.items()
    ]
    assert cluster_near_duplicates(documents(spark, pages)).where(
        "keep"
    ).count() == len(pages)
    assert len(pages) / 2 < sum(pair_counts) < 2 * len(pages)
