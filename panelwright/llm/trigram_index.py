"""A trigram inverted index for finding the candidate documents of a regular expression (based on Cox, 2012).

Posting lists are stored as bitmaps over blocks of 64 document ids. Intersections and unions are computed per block with
bitwise operations, so no posting list is collected into a single task, even for a trigram found in every document.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

# A query is either a trigram or an (operator, operands) pair. An empty "and" matches every document.
Query = str | tuple[str, tuple["Query", ...]]
MATCH_ALL: Query = ("and", ())

_MAX_EXPANSIONS = 16
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Java and Python differ on nested classes, class intersections, vertical whitespace and Unicode case folding.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-zA-Z]*[ux]")


def build_trigram_query(pattern: str) -> Query:
    """Build a boolean query over lowercase ASCII trigrams that every text matching ``pattern`` satisfies.

    Unsupported syntax adds no constraint, so the query is at worst :data:`MATCH_ALL` and has no false negatives.
    """
    try:
        return (
            MATCH_ALL
            if _DIALECT_SPECIFIC_SYNTAX.search(pattern)
            else _concatenation_query(syntax.parse(pattern))
        )
    except re.error:
        return MATCH_ALL


def _combine_queries(operator: str, operands: Sequence[Query]) -> Query:
    if operator == "or" and MATCH_ALL in operands:
        return MATCH_ALL
    distinct = tuple(
        dict.fromkeys(operand for operand in operands if operand != MATCH_ALL)
    )
    return distinct[0] if len(distinct) == 1 else (operator, distinct)


def _match_any_literal(literals: set[str]) -> Query:
    trigram_lists = [
        [literal[start : start + 3] for start in range(len(literal) - 2)]
        for literal in sorted(literals)
    ]
    return _combine_queries(
        "or", [_combine_queries("and", trigrams) for trigrams in trigram_lists]
    )


def _concatenation_query(nodes: Sequence[tuple]) -> Query:
    """Expand runs of consecutive nodes into literals, up to the expansion limit, and require a match for each run."""
    clauses, run_literals = [], {""}
    for opcode, argument in nodes:
        node_literals = _expand_literals([(opcode, argument)])
        if node_literals and len(run_literals) * len(node_literals) <= _MAX_EXPANSIONS:
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in node_literals
            }
            continue
        clauses.append(_match_any_literal(run_literals))
        run_literals = node_literals or {""}
        if opcode is syntax.BRANCH:
            clauses.append(
                _combine_queries(
                    "or", [_concatenation_query(branch) for branch in argument[1]]
                )
            )
        elif opcode is syntax.SUBPATTERN or (
            opcode in _REPEAT_OPCODES and argument[0] > 0
        ):
            clauses.append(_concatenation_query(argument[-1]))
    return _combine_queries("and", [*clauses, _match_any_literal(run_literals)])


def _expand_literals(nodes: Sequence[tuple]) -> set[str] | None:
    """Return all strings a concatenation matches, lowercased, or None if there are too many or any is non-ASCII."""
    literals = {""}
    for opcode, argument in nodes:
        if opcode is syntax.LITERAL and argument < 128:
            alternatives = [{chr(argument).lower()}]
        elif opcode is syntax.AT:
            alternatives = [{""}]
        elif opcode is syntax.IN and len(argument) <= _MAX_CHAR_CLASS_SIZE:
            alternatives = [_expand_literals([member]) for member in argument]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in argument[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(argument[-1])]
        elif opcode in _REPEAT_OPCODES and argument[:2] == (0, 1):
            alternatives = [{""}, _expand_literals(argument[-1])]
        else:
            return None
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for alternative in alternatives
            for suffix in alternative
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def iter_trigrams(query: Query) -> Iterator[str]:
    """Yield the trigrams referenced by a query."""
    if isinstance(query, str):
        yield query
    else:
        for operand in query[1]:
            yield from iter_trigrams(operand)


def doc_block_id(doc_id: Column) -> Column:
    """Return the id of the 64-document block that contains ``doc_id``."""
    return shiftright(doc_id, 6)


def is_in_bitmap(doc_id: Column, bitmap: Column) -> Column:
    """Return whether a document's bit is set in its block's bitmap. A null bitmap is treated as empty."""
    return bit_get(bitmap, doc_id.bitwiseAND(63).cast("int")).eqNullSafe(1)


def build_index(texts: DataFrame) -> DataFrame:
    """Build ``(trigram, block, bitmap)`` postings from the lowercased UTF-8 bytes of ``(doc_id, text)`` rows.

    Materialize the index to reuse it across searches. If left lazy, a search's trigram filter is pushed down ahead of
    the shuffle.
    """
    encoded = texts.select("doc_id", lower("text").cast("binary").alias("data"))
    last_position = length("data") - 2
    positions = encoded.withColumn(
        "position", explode(when(last_position > 0, sequence(lit(1), last_position)))
    )
    trigram = substring("data", col("position"), 3).cast("string").alias("trigram")
    doc_bit = expr("shiftleft(1L, int(doc_id & 63))")
    return positions.groupBy(trigram, doc_block_id(col("doc_id")).alias("block")).agg(
        bit_or(doc_bit).alias("bitmap")
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that matches any query, with ``bitmaps`` holding the matching documents per query."""

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        operator, operands = query
        return functools.reduce(
            Column.bitwiseAND if operator == "and" else Column.bitwiseOR,
            map(evaluate, operands),
        )

    filtered_index = index.where(
        col("trigram").isin(
            sorted({trigram for query in queries for trigram in iter_trigrams(query)})
        )
    )
    postings = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "postings"
    )
    bitmaps = array(*map(evaluate, queries)).cast("array<long>").alias("bitmaps")
    blocks = filtered_index.groupBy("block").agg(postings).select("block", bitmaps)
    return blocks.where(exists("bitmaps", lambda bitmap: bitmap != 0))
