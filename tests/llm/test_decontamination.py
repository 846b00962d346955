"""Test benchmark contamination detection on handwritten cases. All questions are synthetic."""

import random
import re

from panelwright.llm.decontamination import (
    NUMBER_WORDS,
    SENTENCE_STARTERS,
    UNIT_WORDS,
    find_contamination,
)
from panelwright.session import create_small_dataframe
from tests.llm.support import (
    documents,
    has_python_operators,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much farther does {} walk than {} in the end?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", 5, "miles", "Bob", "Ann"
)
SHORT_QUESTION = "name the longest river that flows through three capitals"
NUMERIC_TEXT = " ".join(map(str, range(10, 30)))
CITIES_QUESTION = "Which lies farther north of the equator: Oslo, Riga, New York or the old port of Le Havre?"

BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, "too short"),
    (6, SHORT_QUESTION),
    (7, CITIES_QUESTION),
]

CASES = [
    (f"Homework:\n{ORIGINAL_QUESTION} Answer below.", [1]),
    (ORIGINAL_QUESTION.upper(), [1]),
    (ORIGINAL_QUESTION.lower().replace(" ", " ,\n"), [1]),
    (
        QUESTION_TEMPLATE.format("Zoë", "12.5", "km", "Li", "seven", "km", "Li", "Zoë"),
        [1],
    ),
    (QUESTION_TEMPLATE.format("Bob", 4, "feet", "Ann", 4, "feet", "Ann", "Bob"), [1]),
    (" ".join(ORIGINAL_QUESTION.split()[:13]), [1]),
    (
        " ".join([*random_words(0, 100_000), ORIGINAL_QUESTION, SHORT_QUESTION]),
        [1, 2, 6],
    ),
    (NUMERIC_TEXT, [3]),
    ("too short", [5]),
    # Multi-word slot values, and punctuation within or between slots.
    (
        QUESTION_TEMPLATE.format(
            "Mary Jane Lee",
            "twenty-five",
            "km",
            "Li O'Neil",
            "1/2",
            "km",
            "Li O'Neil",
            "Mary Jane Lee",
        ),
        [1],
    ),
    (
        "Suppose "
        + QUESTION_TEMPLATE.format(
            "Jean-Luc", "two hundred", "m", "Li", "1.5 thousand", "m", "Li", "Jean-Luc"
        ),
        [1],
    ),
    (CITIES_QUESTION.replace(",", ""), [7]),
    (CITIES_QUESTION.replace(" ", "\n"), [7]),
    # Same template, but with inconsistent slot substitutions.
    (QUESTION_TEMPLATE.format("Zoë", 12, "km", "Li", 7, "km", "Max", "Eve"), []),
    (
        QUESTION_TEMPLATE.format("Mary Lee", 12, "km", "Li", 7, "km", "Li", "Mary Fox"),
        [],
    ),
    (QUESTION_TEMPLATE.format("Li", 12, "km", "Li", 7, "km", "Li", "Li"), []),
    (QUESTION_TEMPLATE.format("Zoë", 12, "km", "Li", 7, "hours", "Li", "Zoë"), []),
    (" ".join(ORIGINAL_QUESTION.split()[:12]), []),
    (" ".join(SHORT_QUESTION.split()[:8]), []),
    (" ".join(map(str, range(50, 90))), []),
    ("too long", []),
    ("", []),
    (None, []),
]


def test_detects_verbatim_items_and_consistent_slot_substitutions(spark, capsys):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)] + [
        (0, CASES[0][0]),
        (None, ORIGINAL_QUESTION),
    ]
    benchmark = with_clashing_columns(
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )
    result = find_contamination(documents(spark, rows), benchmark)
    assert not has_python_operators(result, capsys)
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = [] if row.doc_id is None else CASES[row.doc_id][1]
        assert (row.item_ids, row.contaminated) == (
            expected,
            bool(expected),
        ), row.doc_id
    assert {row.matched_tokens for row in actual if row.doc_id in (0, 3)} == {
        len(ORIGINAL_QUESTION.split())
    }


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    for items, expected in [([], False), ([(None, ORIGINAL_QUESTION)], True)]:
        [row] = find_contamination(
            docs, create_small_dataframe(spark, items, "item_id long, text string")
        ).collect()
        assert (row.contaminated, row.item_ids) == (expected, [])


def assert_contamination_matches(
    spark,
    items: dict[int, list[str]],
    cases: list[tuple[list[str], list[int]]],
    **kwargs,
):
    benchmark = create_small_dataframe(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        "item_id long, text string",
    )
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(cases)]
    )
    actual = {
        row.doc_id: row.item_ids
        for row in find_contamination(docs, benchmark, **kwargs).collect()
    }
    assert actual == {doc_id: expected for doc_id, (_, expected) in enumerate(cases)}


def test_items_shorter_than_window_require_full_match(spark):
    items = {length: random_words(length, length) for length in range(1, 8)}
    cases = [
        ([*random_words(50, 9), *words, *random_words(51, 9)], [item_id])
        for item_id, words in items.items()
    ]
    cases += [(words, [item_id]) for item_id, words in items.items()] + [
        (words[1:], []) for words in items.values()
    ]
    cases += [(["So: who wrote Emma?"], [8]), (["Who wrote Ulysses?"], [])]
    assert_contamination_matches(
        spark, items | {8: ["Who wrote Emma?"], 9: ["?!"]}, cases, min_bytes=1
    )


def test_detects_items_with_inserted_deleted_or_replaced_words(spark):
    items = {length: random_words(length, length) for length in range(8, 26)} | {
        1: NUMERIC_TEXT.split()
    }
    cases = []
    for item_id, words in items.items():
        for n_inserted, n_deleted in [(1, 0), (0, 1), (1, 1), (3, 0), (0, 3)]:
            expected = (
                [item_id] if len(words) - n_deleted >= min(len(words), 13) else []
            )
            for i in range(
                max(n_inserted, n_deleted),
                len(words) - n_deleted - max(n_inserted, n_deleted) + 1,
            ):
                cases.append(
                    (
                        [
                            *random_words(50, 3),
                            *words[:i],
                            *random_words(51, n_inserted),
                            *words[i + n_deleted :],
                        ],
                        expected,
                    )
                )
    cases += [
        ([*items[20][:10], *random_words(52, 40), *items[20][10:]], []),
        (items[20][:10] * 2, []),
    ]
    for trailing_names, expected in [(("Li", "Zoë"), [2]), (("Max", "Eve"), [])]:
        cases.append(
            (
                [
                    QUESTION_TEMPLATE.replace("How", "So how").format(
                        "Zoë", 12, "km", "Li", 7, "km", *trailing_names
                    )
                ],
                expected,
            )
        )
    assert_contamination_matches(spark, items | {2: [ORIGINAL_QUESTION]}, cases)


def test_flags_only_distinctive_short_items_and_supports_unspaced_scripts(spark):
    chinese = "长江是中国最长的河流吗"
    items = [
        "the",
        "A",
        "1",
        "thank you very much",
        "purple monkey dishwasher",
        chinese,
    ]
    texts = [f"And thank you very much, {word}" for word in random_words(1, 11)] + [
        "a cat, the dog and 1 hen"
    ]
    texts += ["I said purple monkey dishwasher"] * 30 + [
        f"老师问我们{chinese}我们都不知道",
        "长江是一条河流",
    ]
    benchmark = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    actual = find_contamination(documents(spark, enumerate(texts)), benchmark).drop(
        "matched_tokens"
    )
    expected = (
        [(False, [], [3])] * 11 + [(False, [], [0, 1, 2])] + [(True, [4], [])] * 30
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, *row)
            for doc_id, row in enumerate([*expected, (True, [5], []), (False, [], [])])
        ],
    )


def reference_template(text: str) -> list[tuple[str, str]]:
    """Return the ``(kind, value)`` of each token, assuming single-word slots."""

    def classify_token(token: str) -> str:
        if token.isdigit() or token.lower() in NUMBER_WORDS:
            return "<number>"
        if token.lower() in UNIT_WORDS:
            return "<unit>"
        return (
            "<name>"
            if token.istitle() and token.lower() not in SENTENCE_STARTERS
            else token.lower()
        )

    return [
        (classify_token(token), token.lower()) for token in re.findall(r"\w+", text)
    ]


def reference_contains_item(text: str, item: str) -> bool:
    """Check whether the text contains the item's full template.

    Each slot value must map to a single replacement, and distinct names must remain distinct.
    """
    text_tokens = reference_template(text)
    item_tokens = reference_template(item)
    for start in range(len(text_tokens) - len(item_tokens) + 1):
        pairs = {(*old, *new) for old, new in zip(item_tokens, text_tokens[start:])}
        names = [new for kind, _, _, new in pairs if kind == "<name>"]
        is_consistent = len(pairs) == len(set(item_tokens)) and len(set(names)) == len(
            names
        )
        if is_consistent and all(pair[0] == pair[2] for pair in pairs):
            return True
    return False


def test_randomly_filled_templates_match_reference(spark):
    templates = ["{n} gave {n} about {x} {u} while {n} kept only {x} {u} back"]
    templates += ["if {n} runs {x} {u} then can {n} run far"]
    slot_values = {
        "n": ["Ann", "Bob", "Zoë"],
        "x": ["3", "seven"],
        "u": ["km", "kg", "km", "apples"],
    }
    items = [
        "Ann gave Bob about 3 km while Ann kept only 5 km back",
        "if Ann runs 3 km then can Bob run far",
    ]
    rng = random.Random(4)
    questions = [
        re.sub(
            r"{(.)}",
            lambda slot: rng.choice(slot_values[slot[1]]),
            rng.choice(templates),
        )
        for _ in range(400)
    ]
    texts = [
        " ".join([*random_words(i, 5), question, *random_words(-i, 5)])
        for i, question in enumerate(questions)
    ]
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if reference_contains_item(text, item)
        ]
        for text in texts
    ]
    assert {tuple(item_ids) for item_ids in expected} == {(), (0,), (1,)}
    assert_contamination_matches(
        spark,
        {item_id: [item] for item_id, item in enumerate(items)},
        list(zip(zip(texts), expected, strict=True)),
    )
