"""Detect benchmark items in documents, even with substituted numbers, names or units. Uses only Spark built-ins.

"Ann walks 3 miles" and "Bob O'Neil walks twenty-five km" have the same *template*, ``<name> walks <number> <unit>``.
Sliding windows over the templates are hash-joined. Windows that match at the same offset between a document and an item
form an *alignment*, whose placeholders are then validated: a re-parameterised question substitutes the same new value
for every occurrence of a value. Alignments are extended across short gaps of inserted, deleted or replaced tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelwright.llm.tables import select_texts_with_id, materialize_lookup_table, store
from panelwright.operators.partitioning import join_summary

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards
    mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons ml liter liters litre
    litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent degree degrees
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for given he her his how if in it of on she so
    suppose that the their then there they this to we what when where which who why with you
""".split()

# Scripts written without spaces between words, tokenised per character: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_CHAR = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_WORD = rf"(?=\p{{L}}){_WORD_CHAR}++"
_WORD_END = f"(?!{_WORD_CHAR})"

# A multi-word number or name is a single token, so substituting it does not shift the remaining token positions.
_CAPITALISED_WORD = r"(?:\p{Lu}['’])?(?=\p{Lu}\p{Ll})" + _WORD
_NAME_WORD = (
    rf"(?=\p{{Lu}})(?!(?i:{'|'.join(SENTENCE_STARTERS)}){_WORD_END}){_CAPITALISED_WORD}"
)
_NUMBER_WORD = f"(?i:{'|'.join(NUMBER_WORDS)}){_WORD_END}"
_NAME_PATTERN = f"{_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,3}}+"
_NUMBER_PATTERN = (
    f"(?:[0-9]++(?:[.,/:][0-9]++)*+|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD}){{0,5}}+"
)
_TOKEN_PATTERN = (
    rf"(?![\s.,])(?:{_NUMBER_PATTERN}|{_NAME_PATTERN}|{_WORD}|\p{{L}}\p{{M}}*+|[$€£¥%])"
)
_SEPARATOR_PATTERN = r"(?!(?<=[0-9])[.,/:][0-9])[^\p{L}\p{M}0-9$€£¥%]++"

# Maximum number of 8-byte window hashes to broadcast. Enough for over 100,000 benchmark items.
_MAX_BROADCAST_KEYS = 10_000_000

_MATCHED_TOKENS_SCHEMA = (
    "array<struct<place: int, kind: string, original: string, found: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_literals: int = 6,
    max_gap: int = 3,
    min_bytes: int = 8,
    max_doc_frequency: tuple[int, float] = (10, 1e-6),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the best alignment's ``matched_tokens`` per row.

    ``benchmark`` has ``item_id`` and ``text``. An item matches when one alignment covers ``min_tokens`` tokens, or all
    of a shorter item, either verbatim or with consistent substitutions and at least ``min_literals`` non-placeholder
    tokens. Tokens that match beyond a gap of up to ``max_gap`` on either side also count. Matching ignores punctuation
    and whitespace, and tolerates passages written entirely in lower or upper case.

    An item with fewer than ``window_size`` tokens must match contiguously and may do so by chance. It counts as
    contamination only if it is distinctive: its tokens total at least ``min_bytes``, and the number of distinct texts
    containing it is within ``max_doc_frequency`` (a base count plus a fraction of all documents). Other matches are
    reported only in ``common_item_ids``.

    Texts are searched in full, without truncation. Texts and items without tokens, and rows with a null ``doc_id``,
    never match. Duplicate rows get identical results. An item with a null id is detected but not listed. Empty input
    produces empty output.
    """
    matches = _find_alignments(
        select_texts_with_id(docs), benchmark, window_size, min_tokens, max_gap
    )
    required_tokens = least("item_length", lit(min_tokens))

    def is_template_match(tokens: Column) -> Column:
        placeholders = F.filter(tokens, lambda token: _is_placeholder(token["kind"]))
        num_matched, num_placeholders = (
            F.size(array_distinct(array["place"])) for array in (tokens, placeholders)
        )
        return (
            (num_matched >= required_tokens)
            & (num_matched - num_placeholders >= min_literals)
            & _is_consistent_substitution(placeholders)
        )

    tokens = col("tokens")
    is_verbatim = col("verbatim_tokens") >= required_tokens
    matches = matches.where(
        is_verbatim
        | is_template_match(tokens)
        | is_template_match(concat(tokens, "resumed"))
    )
    metrics = [
        F.size(tokens).alias("tokens"),
        octet_length(array_join(tokens["original"], "")).alias("bytes"),
    ]
    matches = store(
        matches.select(
            "doc_id", "content", "item_id", "reading", "item_length", *metrics
        ),
        "item-matches",
    )

    short_matches = matches.where(col("item_length") < window_size)
    doc_frequencies = materialize_lookup_table(
        short_matches.groupBy("reading").agg(
            F.count_distinct("content").alias("texts")
        ),
        "item-spread",
    )
    frequency_threshold = max_doc_frequency[0] + (
        0 if doc_frequencies.isEmpty() else max_doc_frequency[1] * docs.count()
    )
    is_distinctive = isnull("texts") | (
        (col("bytes") >= min_bytes) & (col("texts") <= frequency_threshold)
    )
    item_ids = sort_array(collect_set(when(is_distinctive, col("item_id"))))
    matches_by_doc = (
        join_summary(matches, doc_frequencies, ["reading"])
        .groupBy("doc_id")
        .agg(
            item_ids.alias("item_ids"),
            F.max(when(is_distinctive, tokens)).alias("matched_tokens"),
            sort_array(array_except(collect_set("item_id"), item_ids)).alias(
                "common_item_ids"
            ),
        )
    )
    joined = docs.select(col("doc_id").cast("long")).join(
        matches_by_doc, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        col("matched_tokens").isNotNull().alias("contaminated"),
        coalesce("item_ids", F.array()).alias("item_ids"),
        coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("common_item_ids", F.array()).alias("common_item_ids"),
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _is_placeholder(kind: Column) -> Column:
    return kind.startswith("<")


def _token_kind(token: Column, value: Column) -> Column:
    """Return the placeholder for a number, unit or name token, and the lowercase ``value`` for any other token."""
    is_name = (
        (token != value)
        & token.rlike(f"^{_CAPITALISED_WORD}")
        & ~value.isin(SENTENCE_STARTERS)
    )
    return (
        when(
            F.ascii(value).between(ord("0"), ord("9")) | value.isin(NUMBER_WORDS),
            NUMBER,
        )
        .when(value.isin(UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(value)
    )


def _anchor(position: Column | int, width: Column) -> Column:
    """Return a cheap prefix hash of a window's first two token kinds, or of its only one."""
    return xxhash64(get("kinds", position), when(width > 1, get("kinds", position + 1)))


def _build_windows(
    df: DataFrame,
    add_window_sizes: Callable[[DataFrame], DataFrame],
    max_size: int,
    context_size: int,
) -> DataFrame:
    """Explode ``text`` into windows with ``position``, hash ``key``, ``kinds``, ``values`` and the text's ``length``.

    ``add_window_sizes`` emits one row per window ``size`` needed at each position, up to ``max_size``. ``before`` and
    ``after`` hold up to ``context_size`` adjacent tokens, nearest first. A window consisting almost entirely of
    placeholders would match any table of numbers, so its key is hashed from its values instead.
    """
    passthrough_cols = df.drop("text").columns
    df = df.select(*passthrough_cols, _tokenize(col("text")).alias("tokens"))
    df = df.withColumn("values", transform("tokens", lower))
    df = df.withColumn("kinds", zip_with("tokens", "values", _token_kind))
    length = col("length")
    size = col("size")
    position = col("position")
    df = df.withColumn("length", F.size("kinds"))
    df = add_window_sizes(
        df.withColumn(
            "position", explode(when(length > 0, sequence(lit(0), length - 1)))
        )
    )
    # Without the coalesce, Spark would infer a filter on the length and tokenise every text again to evaluate it.
    df = df.where(coalesce(position + size <= length, lit(False)))
    array_cols = ("kinds", "values")
    kinds, values = (
        [
            when(size > offset, get(name, position + offset))
            for offset in range(max_size)
        ]
        for name in array_cols
    )
    is_template = (
        4 * sum(when(~_is_placeholder(kind), 1).otherwise(0) for kind in kinds) >= size
    )
    num_before = least(position, lit(context_size))
    before = [
        reverse(F.slice(name, position - num_before + 1, num_before)).alias(name)
        for name in array_cols
    ]
    return df.select(
        *passthrough_cols,
        position,
        length,
        is_template.alias("is_template"),
        when(is_template, xxhash64(*kinds)).otherwise(xxhash64(*values)).alias("key"),
        *[F.slice(name, position + 1, size).alias(name) for name in array_cols],
        struct(*before).alias("before"),
        struct(
            *[
                F.slice(name, position + size + 1, context_size).alias(name)
                for name in array_cols
            ]
        ).alias("after"),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, min_tokens: int, max_gap: int
) -> DataFrame:
    """Build windows for several tokenisation variants of each benchmark item.

    A lowercase variant is needed because lowercase text has no detectable names. Punctuation determines which words
    merge into one placeholder, so space-separated and comma-separated variants are included too. An item shorter than
    ``window_size`` is a single window. If one gap could break all of an item's windows, it also gets smaller windows,
    half the length of the tokens that would remain.
    """
    separator_variants = [
        regexp_replace("text", _SEPARATOR_PATTERN, separator)
        for separator in (" ", ", ")
    ]
    variants = benchmark.select(
        "item_id", explode(F.array("text", *separator_variants)).alias("text")
    )
    variants = variants.select(
        "item_id", explode(F.array("text", lower("text"))).alias("text")
    )
    variants = variants.withColumn(
        "reading", xxhash64(_tokenize(col("text")))
    ).dropDuplicates(["item_id", "reading"])
    length = col("length")
    half_size = ceil(
        greatest(least(length, lit(min_tokens)), length - max_gap) / 2
    ).cast("int")
    sizes = when(length < window_size, F.array(length)).otherwise(
        F.array(lit(window_size), least(half_size, lit(window_size)))
    )
    exploded_sizes = explode(array_distinct(sizes))
    windows = _build_windows(
        variants,
        lambda df: df.withColumn("size", exploded_sizes),
        window_size,
        min_tokens + max_gap,
    )
    rename_map = {
        name: f"item_{name}"
        for name in ("position", "length", "values", "before", "after")
    }
    return store(windows.withColumnsRenamed(rename_map), "benchmark-windows")


def _find_alignments(
    texts: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    min_tokens: int,
    max_gap: int,
) -> DataFrame:
    """Return one row per document, item and offset, with the matched ``tokens`` and those ``resumed`` after a gap.

    ``verbatim_tokens`` counts the tokens in windows with no substitutions, plus the unchanged tokens that extend them
    past a gap. A document window is hashed only if an item window of the same size shares its prefix, so extra sizes
    are cheap. A semi-join on the hashes follows, so only the few matching windows are materialised and shuffled.
    """
    item_windows = _build_benchmark_windows(benchmark, window_size, min_tokens, max_gap)
    counts_by_size = dict(item_windows.groupBy(F.size("kinds")).count().collect()) or {
        window_size: 0
    }
    can_broadcast = sum(counts_by_size.values()) <= _MAX_BROADCAST_KEYS
    size = F.size("kinds")

    def add_window_sizes(df: DataFrame) -> DataFrame:
        # Each row still carries its full text, so avoid a shuffle here.
        if not can_broadcast:
            return df.withColumn("size", explode(lit(sorted(counts_by_size))))
        anchors = item_windows.select(
            _anchor(0, size).alias("anchor"), size.alias("size")
        ).distinct()
        df = df.withColumn(
            "width",
            explode(lit(sorted({min(num_tokens, 2) for num_tokens in counts_by_size}))),
        )
        return df.join(
            broadcast(anchors), _anchor(col("position"), col("width")) == col("anchor")
        )

    item_keys = (
        broadcast(item_windows[["key"]]) if can_broadcast else item_windows[["key"]]
    )
    doc_windows = _build_windows(
        texts.withColumn("content", xxhash64("text")),
        add_window_sizes,
        window_size,
        min_tokens + max_gap,
    )
    matches = (
        doc_windows.drop("kinds", "is_template")
        .join(item_keys, "key", "left_semi")
        .join(item_windows, "key")
    )

    first_pos = col("item_position")
    last_pos = col("item_position") + F.size("kinds") - 1
    matches = matches.withColumns(
        {f"gap_{side}": _find_best_gap(side, max_gap) for side in ("before", "after")}
    )
    matches = matches.withColumn(
        "resumed",
        concat(
            _tokens_beyond_gap("before", first_pos, -1),
            _tokens_beyond_gap("after", last_pos, 1),
        ),
    )
    positions = sequence(first_pos, last_pos)
    tokens = arrays_zip(positions, "kinds", "item_values", "values").cast(
        _MATCHED_TOKENS_SCHEMA
    )
    resumed_verbatim = F.filter(
        "resumed", lambda token: token["original"] == token["found"]
    )["place"]
    verbatim_positions = when(
        col("values") == col("item_values"), concat(positions, resumed_verbatim)
    )
    return matches.groupBy(
        "doc_id",
        "content",
        "item_id",
        "reading",
        "item_length",
        col("position") - first_pos,
    ).agg(
        array_distinct(flatten(collect_set(tokens))).alias("tokens"),
        flatten(collect_set("resumed")).alias("resumed"),
        F.size(array_distinct(flatten(collect_set(verbatim_positions)))).alias(
            "verbatim_tokens"
        ),
    )


def _find_best_gap(side: str, max_gap: int) -> Column:
    """Find the gap (tokens ``added`` and ``dropped``) on one side of a window after which the match resumes longest.

    A resumed match whose ``length`` is shorter than the gap is rejected as coincidental. Returns null if the match
    continues without a gap or does not resume.
    """
    doc_context = col(side)
    item_context = col(f"item_{side}")

    def tokens_match(doc_index: Column | int, item_index: Column | int) -> Column:
        same_kind, same_value = (
            get(doc_context[name], doc_index) == get(item_context[name], item_index)
            for name in ("kinds", "values")
        )
        return coalesce(same_value | (same_kind & col("is_template")), lit(False))

    def score_gap(gap: Column) -> Column:
        match_flags = transform(
            sequence(lit(0), F.size(item_context["kinds"])),
            lambda i: tokens_match(gap[0] + i, gap[1] + i),
        )
        length = (array_position(match_flags, False) - 1).cast("int").alias("length")
        fields = (
            length,
            (-gap[0] - gap[1]).alias("narrowness"),
            gap[0].alias("added"),
            gap[1].alias("dropped"),
        )
        return when(length >= array_max(gap), struct(*fields))

    candidate_gaps = lit(
        [
            [added, dropped]
            for added in range(max_gap + 1)
            for dropped in range(max_gap + 1)
        ]
    )
    return when(~tokens_match(0, 0), array_max(transform(candidate_gaps, score_gap)))


def _tokens_beyond_gap(side: str, boundary_pos: Column, direction: int) -> Column:
    """Return the tokens matched past the gap on one side of a window, which ends at item position ``boundary_pos``."""
    doc_context = col(side)
    item_context = col(f"item_{side}")
    gap = col(f"gap_{side}")

    def build_token_struct(kind: Column, index: Column) -> Column:
        item_value = get(item_context["values"], gap["dropped"] + index)
        doc_value = get(doc_context["values"], gap["added"] + index)
        return struct(
            boundary_pos + direction * (gap["dropped"] + index + 1),
            kind,
            item_value,
            doc_value,
        )

    kinds = coalesce(
        F.slice(item_context["kinds"], gap["dropped"] + 1, gap["length"]), F.array()
    )
    return transform(kinds, build_token_struct).cast(_MATCHED_TOKENS_SCHEMA)


def _is_consistent_substitution(placeholders: Column) -> Column:
    """Check that each value has one replacement and distinct names stay distinct. Numbers may share a replacement."""

    def count_distinct(tokens: Column, *fields: str) -> Column:
        return F.size(
            array_distinct(
                transform(tokens, lambda token: F.array(*map(token.getField, fields)))
            )
        )

    names = F.filter(placeholders, lambda token: token["kind"] == NAME)
    has_single_replacement = count_distinct(
        placeholders, "original", "found"
    ) == count_distinct(placeholders, "original")
    return has_single_replacement & (
        count_distinct(names, "found") == count_distinct(names, "original")
    )
