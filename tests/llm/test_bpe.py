"""Test the backtracking encoder against naive BPE merging, and encode/decode against the tokenizers library."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelwright.llm import bpe
from panelwright.llm.backtracking import BacktrackingEncoder
from panelwright.session import create_small_dataframe
from tests.llm.support import CLASHING_NAMES, documents, random_words

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def replay_merges(text: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.text("ab", max_size=40))
def test_backtracking_matches_naive_bpe_for_random_merges(seed, text):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    for _ in range(20):
        if (
            "".join(
                pair := (rng.choice(tokens[:8]), rng.choice(tokens))[
                    :: rng.choice([1, -1])
                ]
            )
            not in tokens
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder("ab", merges)
    assert [
        encoder.tokens[token_id] for token_id in encoder.encode(text)
    ] == replay_merges(text, merges)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *"aZ7 \t\n\r\x0b\x1c\x85\xa0\u2003\u200b\u3000'’.!İΣßǅ\u0301\u1100\u1161\u212b²½٣漢😀\0",
        "'s",
        "'LL",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    unicode_sample = "".join(
        chr(codepoint)
        for codepoint in range(1, 0x20000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    long_texts = [
        "a" * 30_001,
        "".join(random_words(1, 3000)),
        " ".join(random_words(2, 9000)),
    ]
    return [*texts, None, "", " ", "ΟΔΟΣ", unicode_sample, *long_texts]


@pytest.mark.parametrize(
    ("name", "packed"),
    [(TOKENIZERS[0], False), (TOKENIZERS[0], True), (TOKENIZERS[1], False)],
)
def test_encode_and_decode_match_tokenizers_library(spark, name, packed):
    path = bpe.tokenizer_path(name)
    texts = edge_case_texts()
    reference_tokenizer = Tokenizer.from_file(str(path))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, rows).withColumns({"token_ids": lit(1), "decoded": lit(2)})
    result = bpe.decode(bpe.encode(docs, path, packed), path).toArrow()
    assert result.column_names == [
        "doc_id",
        *CLASHING_NAMES,
        "token_ids",
        "decoded",
    ] and len(result) == len(rows)
    for row in result.to_pylist():
        text = dict(rows)[row["doc_id"]] or ""
        ids = (
            np.frombuffer(row["token_ids"], "<u4").tolist()
            if packed
            else row["token_ids"]
        )
        assert (
            ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text[:50]
        assert row["decoded"] == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert name == TOKENIZERS[0] or row["decoded"] == text


def test_cache_eviction_bounds_size_and_preserves_results(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 600)
    cache = bpe._ArrowCache()
    for seed in range(30):
        word_lists = [random_words(seed, 40, vocabulary=200), []]
        joined = cache.join(
            pa.array(word_lists),
            lambda misses: pa.array([word.upper() for word in misses], pa.binary()),
        )
        assert (
            joined.to_pylist()
            == ["".join(words).upper().encode() for words in word_lists]
            and len(cache.strings) < 90
        )


def test_decode_skips_invalid_token_ids(spark):
    df = create_small_dataframe(
        spark, [([None, 64, -1, 10**6, 65],), (None,), ([127],)], "token_ids array<int>"
    ).coalesce(1)
    decoded = bpe.decode(df, bpe.tokenizer_path(TOKENIZERS[1]))
    assert [row.decoded for row in decoded.collect()] == ["ab", "", "\ufffd"]
