"""Tests for suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from panelwright.llm.substring_dedup import remove_duplicate_substrings
from panelwright.llm.suffix_array import build_suffix_arrays
from tests.llm.support import documents, random_words


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[int, list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    arrays(
        np.uint8,
        array_shapes(min_dims=2, max_dims=2, max_side=24),
        elements=st.sampled_from([0, 1, 2, 255]),
    )
)
def test_suffix_arrays_are_sorted(texts):
    for text, suffix_array in zip(
        map(bytes, texts), build_suffix_arrays(texts), strict=True
    ):
        assert list(suffix_array) == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


def test_suffix_arrays_of_self_similar_texts():
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = bytes(i.bit_count() % 2 for i in range(900))
    texts = [
        fibonacci[-1][:900],
        thue_morse,
        b"a" * 899 + b"b",
        b"abc" * 300,
        random.Random(0).randbytes(900),
    ]
    for text, suffix_array in zip(
        texts,
        build_suffix_arrays(np.array([list(text) for text in texts], np.uint8)),
        strict=True,
    ):
        assert list(suffix_array) == sorted(range(900), key=lambda start: text[start:])


def assert_matches_reference(
    spark, texts: dict, window: int, extra_rows=(), **options
) -> None:
    rows = [*texts.items(), *extra_rows]
    expected = reference_substring_dedup(texts, window) | {
        None: (len(text), [], text.encode()) for doc_id, text in rows if doc_id is None
    }
    actual = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_bytes, list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id
        ], row.doc_id


def test_removes_exact_duplicate_spans_and_handles_edge_case_rows(spark):
    rng = random.Random(3)
    passage = " ".join(random_words(0, 60))
    texts = [
        None,
        "",
        "a" * 100,
        "a" * 101,
        "é" * 700,
        "ab " * 400,
        passage[:99],
        passage[:50],
        passage[50:100],
    ]
    for seed in range(1, 120):
        start = rng.randrange(40) if seed % 2 else 0
        excerpt = passage[start : start + rng.choice([60, 98, 99, 100, 101, 130, 300])]
        texts.append(
            "ü".join(random_words(seed, seed % 30))
            + excerpt
            + "ö".join(random_words(-seed, seed % 7))
        )
    texts += [texts[20], " ".join(random_words(7, 40_000) + random_words(7, 30))]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -30))
    assert_matches_reference(
        spark, texts, 100, [*list(texts.items())[:15], (None, passage * 2)]
    )


@pytest.mark.parametrize(("window", "bucket_pieces"), [(1, 16), (9, 10_000), (14, 2)])
def test_dense_duplicates_match_reference_regardless_of_bucket_splits(
    spark, window, bucket_pieces
):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("a\0", k=rng.randrange(120)))
        for doc_id in range(40)
    }
    assert_matches_reference(spark, texts, window, bucket_pieces=bucket_pieces)
