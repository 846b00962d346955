"""Encode text to token ids and decode it again, using a byte-level BPE file from the ``tokenizers`` library.

Each direction is a single pass with no shuffle. The library is used only for normalisation and pre-tokenisation, so
that its Unicode tables apply. :class:`BacktrackingEncoder` applies the merges once per distinct word, and Arrow gathers
the results for each text. Evaluation is lazy; ``tables.store`` runs it with small Arrow batches to reduce memory use.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from panelwright.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
)
from panelwright.llm.backtracking import BacktrackingEncoder
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

_BLOCK_SIZE = 2 << 20
_MEMO_BYTES = 16 << 20
_NEW_STRINGS_AT_ONCE = 10_000

# Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 onwards.
_VISIBLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")]
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))
}

# End-of-word symbols are distinct symbols, represented by adding this offset to the base code point.
_WORD_END_SHIFT = 0x200

_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_DECODED = StructField("decoded", StringType())


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, tokenizer_file: str | Path, packed: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``: an array, or little-endian 32-bit integers as binary if ``packed``.

    The ids match the library's output without added special tokens, truncation or padding. Special tokens that appear
    literally in the text are recognised. Null text yields no ids. All rows and other columns are preserved, except that
    an existing ``token_ids`` column is replaced.
    """
    return _tokenize_documents(docs, tokenizer_file, packed, decoded=False)


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column, matching the library with special tokens kept.

    Unknown and null ids are skipped, and a null list yields an empty string. An existing ``decoded`` is replaced.
    """
    input_df = encoded_df.drop("decoded")
    return _map_blocks(
        input_df,
        "token_ids",
        tokenizer_file,
        [_TextDecoder],
        [*input_df.schema, _DECODED],
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str | Path, packed: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    return _tokenize_documents(
        docs.drop("decoded"), tokenizer_file, packed, decoded=True
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, packed: bool, decoded: bool
) -> DataFrame:
    texts = docs.drop("token_ids").withColumn("text", coalesce("text", lit("")))
    step_factories = [functools.partial(_TextEncoder, packed=packed)]
    id_type = BinaryType() if packed else ArrayType(IntegerType())
    output_fields = [*texts.drop("text").schema, StructField("token_ids", id_type)]
    if decoded:
        step_factories = [*step_factories, _TextDecoder]
        output_fields = [*output_fields, _DECODED]
    return _map_blocks(texts, "text", tokenizer_file, step_factories, output_fields)


def _map_blocks(
    rows: DataFrame,
    column: str,
    tokenizer_file: str | Path,
    step_factories: Sequence[Callable],
    output_fields: list[StructField],
) -> DataFrame:
    """Build the steps from the tokenizer settings and apply them to blocks of rows, bounded by ``column`` size."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_settings(json.loads(tokenizer_json))
    broadcast = rows.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    length_function = (
        "list_value_length"
        if isinstance(rows.schema[column].dataType, ArrayType)
        else "binary_length"
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so storing the steps there reuses them and their word caches.
        if "steps" not in broadcast.value:
            broadcast.value["steps"] = [
                factory(json.loads(broadcast.value["definition"]))
                for factory in step_factories
            ]
        for batch in batches:
            sizes = (
                pc.call_function(length_function, [batch[column]])
                .fill_null(0)
                .to_numpy()
            )
            for start, stop in split_by_size(sizes, _BLOCK_SIZE):
                yield functools.reduce(
                    lambda block, step: step(block),
                    broadcast.value["steps"],
                    batch[start:stop],
                )
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, StructType(output_fields))


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or '"ByteLevel"' not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers are supported, with or without a word-end suffix."
        )


def _flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's token ids as a flat array, along with the row offsets."""
    if isinstance(column, pa.ListArray):
        return column.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(column)
    return data.view("<i4"), offsets // 4


class _ArrowCache:
    """Maps lists of strings to their concatenated byte values, calling ``compute`` only for cache misses.

    Keys and values are stored in two Arrow arrays, which use a fraction of the memory of a dict. When full, the cache
    evicts the newer half, because frequent strings tend to be in the older half.
    """

    def __init__(self) -> None:
        self.strings = pa.array([], pa.string())
        self.values = pa.array([], pa.binary())

    def join(
        self, string_lists: pa.ListArray, compute: Callable[[np.ndarray], pa.Array]
    ) -> pa.Array:
        while self.strings.nbytes + self.values.nbytes > _MEMO_BYTES:
            self.strings, self.values = (
                column[: len(column) // 2] for column in (self.strings, self.values)
            )
        encoded = string_lists.flatten().cast(pa.string()).dictionary_encode()
        hits = pc.index_in(self.strings, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.strings) + np.arange(len(misses))
        chunks = (
            misses[start : start + _NEW_STRINGS_AT_ONCE]
            for start in range(0, len(misses), _NEW_STRINGS_AT_ONCE)
        )
        computed = [compute(chunk.to_numpy(zero_copy_only=False)) for chunk in chunks]
        self.strings, self.values = pa.concat_arrays(
            [self.strings, misses]
        ), pa.concat_arrays([self.values, *computed])

        data, offsets = flatten_bytes(
            self.values.take(cache_indices[encoded.indices.to_numpy()])
        )
        return to_binary_array(data, offsets[string_lists.offsets.to_numpy()])


class _TextEncoder:
    """Replaces a block's ``text`` column with ``token_ids``."""

    def __init__(self, settings: dict, packed: bool):
        self.packed = packed
        model = settings["model"]
        preprocessor = Tokenizer.from_str(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalize = (
            preprocessor.normalizer.normalize_str if settings["normalizer"] else str
        )
        self.split = preprocessor.pre_tokenizer.pre_tokenize_str
        special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        # A leading space marks a piece as a special token; byte-level pieces never contain a literal space.
        self.special_bytes = {
            f" {token}": token_id.to_bytes(4, "little")
            for token, token_id in special_ids.items()
        }
        self.specials = re.compile(f"({special_pattern or '(?!)'})")
        # Words can be encoded independently only if the tokenizer discards all whitespace between them.
        self.by_word = (
            _COLLAPSE_WHITE_SPACE
            in (settings["normalizer"] or {}).get("normalizers", [])
            and not self.split(" ")
            and not re.search(r"\s", special_pattern)
        )

        self.suffix = model.get("end_of_word_suffix") or ""
        token_to_id = {
            self._fold(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(left, self._fold(right)) for left, right in pairs]
        self.encoder = BacktrackingEncoder(
            [token for token in token_to_id if len(token) == 1], merges
        )
        self.id_bytes = [
            token_to_id[token].to_bytes(4, "little") for token in self.encoder.tokens
        ]
        self.known_words = _ArrowCache()
        self.known_pieces = _ArrowCache()

    def _fold(self, token: str) -> str:
        stem = token.removesuffix(self.suffix)
        return _mark_word_end(stem) if stem and stem != token else token

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self.specials.split(text)):
            pieces += (
                [f" {part}"]
                if index % 2
                else [piece for piece, _ in self.split(self.normalize(part))]
            )
        return pieces

    def _encode_piece(self, piece: str) -> bytes:
        if piece in self.special_bytes:
            return self.special_bytes[piece]
        token_indices = self.encoder.encode(
            _mark_word_end(piece) if self.suffix else piece
        )
        return b"".join([self.id_bytes[index] for index in token_indices])

    def _encode_texts(self, texts: Sequence[str]) -> pa.Array:
        pieces = pa.array([*map(self._pieces, texts)], pa.list_(pa.string()))
        return self.known_pieces.join(
            pieces,
            lambda misses: pa.array([*map(self._encode_piece, misses)], pa.binary()),
        )

    def __call__(self, block: pa.RecordBatch) -> pa.RecordBatch:
        if self.by_word:
            encoded = self.known_words.join(
                pc.ascii_split_whitespace(block["text"]), self._encode_texts
            )
        else:
            encoded = self._encode_texts(block["text"].to_pylist())
        if not self.packed:
            ids, offsets = _flatten_token_ids(encoded)
            encoded = to_list_array(ids, np.diff(offsets))
        return block.append_column("token_ids", encoded).drop_columns("text")


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


class _TextDecoder:
    """Adds a ``decoded`` column to a block by gathering token bytes from a contiguous lookup table indexed by id."""

    def __init__(self, settings: dict):
        # With no decoder configured, the library joins the raw vocabulary tokens with spaces.
        self.spaced = settings["decoder"] is None
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        self.unknown = max(id_to_token) + 1
        token_bytes = [
            self._spell(id_to_token[token_id]) if token_id in id_to_token else b""
            for token_id in range(self.unknown + 1)
        ]
        self.table = to_binary_array(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            lengths_to_offsets([*map(len, token_bytes)]),
        )

    def _spell(self, token: str) -> bytes:
        if self.spaced:
            return f" {token}".encode()
        return (
            bytes(map(_BYTE_OF.get, token))
            if _BYTE_OF.keys() >= set(token)
            else token.encode()
        )

    def __call__(self, block: pa.RecordBatch) -> pa.RecordBatch:
        ids, row_offsets = _flatten_token_ids(block["token_ids"])
        data, offsets = flatten_bytes(
            self.table.take(
                np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
            )
        )
        text_bytes = to_binary_array(data, offsets[row_offsets])
        if self.spaced:
            return block.append_column(
                "decoded",
                pc.binary_replace_slice(text_bytes, 0, 1, b"").cast(pa.string()),
            )
        return block.append_column(
            "decoded",
            pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            ),
        )
