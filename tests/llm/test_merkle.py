"""Test Merkle proofs against a reference tree built level by level, and test document verification."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from panelwright.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from panelwright.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fanout], position % fanout
            proof.append({"before": group[:offset], "after": group[offset + 1 :]})
        level, positions = [digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return level[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    leaves_by_source = defaultdict(list)
    for row in rows:
        leaf = digest(
            *[
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            ]
        )
        leaves_by_source[row[1]].append((row[0] is not None, row[0], leaf))
    sources = sorted(
        leaves_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        reference_merkle_tree(
            [leaf for *_, leaf in sorted(leaves_by_source[source])], fanout
        )
        for source in sources
    ]
    root, top_proofs = reference_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, source, position, leaf, subroot, root, proofs[position] + top_proof)
        for source, (subroot, proofs), top_proof in zip(sources, trees, top_proofs)
        for position, (_, doc_id, leaf) in enumerate(sorted(leaves_by_source[source]))
    ]


def make_documents_by_source_size(sizes: list[int]) -> list[tuple]:
    return [
        (37 * i - size, f"source {size}", "en", i, f"text {i}")
        for size in sizes
        for i in range(size)
    ]


@pytest.mark.parametrize(
    ("fanout", "partition_levels", "sizes"),
    [
        (3, 1, [*range(1, 31), 81, 82, 244]),
        (2, 3, [1, 2, 7, 8, 9, 65]),
        (16, 2, [1, 16, 17, 256, 257, 4097]),
    ],
)
def test_proofs_match_reference_for_full_partial_and_single_leaf_subtrees(
    spark, fanout, partition_levels, sizes
):
    rows = make_documents_by_source_size(sizes)
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    assert_rows_equal(
        build_manifest(docs, fanout=fanout, partition_levels=partition_levels),
        reference_manifest(rows, fanout),
    )


def test_manifest_matches_reference_for_edge_case_rows(spark):
    rows = [
        (1, source, None, None, "é")
        for source in (None, "", "-", "a", "Z", "\uffff", "\U0001f600")
    ]
    rows += [
        (None, None, None, None, None),
        (None, "a", "", 0, ""),
        (2, "a", "en", 1, "-"),
        (2, "a", "en", 1, None),
    ]
    rows += [
        (3, "a", "en", -1, "long " * 400_000),
        *[(4, "copies", "en", 4, "copy")] * 2500,
    ]
    manifest = build_manifest(
        with_clashing_columns(create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)),
        carry=["rank", "position"],
    )
    assert manifest.columns[:4] == ["doc_id", "source", "rank", "position"]
    assert_rows_equal(manifest.drop("rank"), reference_manifest(rows))


def test_manifest_handles_single_row_empty_input_and_invalid_fanout(spark):
    docs = create_small_dataframe(
        spark, make_documents_by_source_size([1]), DOCUMENTS_SCHEMA
    )
    [row] = (
        build_manifest(docs)
        .withColumns(
            {"folded": compute_root_from_proof("leaf"), "siblings": proof_digest()}
        )
        .collect()
    )
    assert row.leaf == row.subroot == row.root == row.folded and (
        row.proof,
        row.siblings,
    ) == ([], digest())
    assert not build_manifest(docs.limit(0)).collect()
    with pytest.raises(ValueError, match="fanout"):
        build_manifest(docs, fanout=1)


def test_verification_rejects_modified_or_added_rows_even_with_forged_manifest(spark):
    rows = make_documents_by_source_size([40, 3])
    manifest = build_manifest(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).toArrow()
    root = manifest["root"][0].as_py()
    # Synthetic rows, deliberately corrupted for this test.
    tampered_rows = [
        (*rows[0][:4], "Text 0"),
        (rows[1][0], "moved", *rows[1][2:]),
        (9999, *rows[2][1:]),
    ]
    docs = with_clashing_columns(
        create_small_dataframe(
            spark, [*tampered_rows, *rows[3:], rows[5]], DOCUMENTS_SCHEMA
        )
    )
    valid_manifest = spark.createDataFrame(manifest)
    forged_manifest = valid_manifest.withColumn(
        "leaf", lit(reference_manifest(tampered_rows[:1])[0][3])
    )
    expected = [
        *[(row[0], False) for row in tampered_rows],
        *[(row[0], True) for row in [*rows[3:], rows[5]]],
    ]
    assert_rows_equal(
        verify_documents(docs, valid_manifest.union(forged_manifest), root), expected
    )
