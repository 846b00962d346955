"""Test per-site boilerplate removal on handwritten cases and against a pure-Python reference implementation."""

import math
import random
from collections import Counter

from panelwright.llm.line_dedup import remove_boilerplate
from panelwright.session import create_small_dataframe
from tests.llm.support import CLASHING_NAMES, with_clashing_columns
from tests.support import assert_rows_equal

LONG_TEXT = "\n".join(f"line {number}" for number in range(50_000))

# (doc_id, site, input text, expected text), where a line on more than half of a site's other pages is boilerplate.
CASES = [
    (1, "a", "menu\nhalf\n\none", "half\n\none"),
    (2, "a", " menu\r\nhalf\n\nmenu", "half\n"),
    (3, "a", "menu", ""),
    (4, "a", "echo\necho\necho\n\nMenu", "echo\necho\necho\n\nMenu"),
    (5, "b", "menu\nalone", "menu\nalone"),
    (6, None, "footer\nsix", "six"),
    (None, None, f"{LONG_TEXT}\nfooter", LONG_TEXT),
    (8, None, None, None),
    (9, "c", "", ""),
    (10, "c", "twice", "twice"),
    (10, "c", "twice", "twice"),
    (11, "d", LONG_TEXT, ""),
    (12, "d", f"{LONG_TEXT}\nown", "own"),
]


def test_removes_lines_by_per_site_document_frequency(spark):
    docs = with_clashing_columns(
        create_small_dataframe(
            spark, CASES, "doc_id long, source string, text string, n_lines string"
        )
    )
    cleaned = remove_boilerplate(docs, max_ratio=0.5, standard_errors=0)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    dropped_counts = [1, 2, 1, 0, 0, 1, 1, 0, 0, 0, 0, 50_000, 50_000]
    expected = [
        (
            doc_id,
            site,
            after,
            0 if before is None else before.count("\n") + 1,
            *["extra"] * len(CLASHING_NAMES),
            count,
        )
        for (doc_id, site, before, after), count in zip(
            CASES, dropped_counts, strict=True
        )
    ]
    assert_rows_equal(cleaned, expected)


def reference_line_dedup(
    pages: list[tuple[str | None, str | None]],
) -> list[str | None]:
    """Return the text of each ``(site, text)`` page after boilerplate removal with default settings."""
    stripped_pages = [
        (site, {line.strip(" \t\r") for line in text.split("\n")})
        for site, text in pages
        if text
    ]
    distinct_pages = {(site, frozenset(lines - {""})) for site, lines in stripped_pages}
    page_counts = Counter(site for site, content in distinct_pages if content)
    line_counts = Counter(
        (site, line) for site, content in distinct_pages for line in content
    )

    def should_keep(site: str | None, line: str) -> bool:
        n_other_matches = line_counts[site, line.strip(" \t\r")] - 1
        n_other_pages = page_counts[site] - 1
        return (
            n_other_matches < 1
            or n_other_matches / n_other_pages
            <= 0.02 + 3 * math.sqrt(0.02 * 0.98 / n_other_pages)
        )

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(site, line))
        for site, text in pages
    ]


def test_default_threshold_scales_with_site_size_and_preserves_duplicated_article(
    spark,
):
    rng, pages = random.Random(3), []
    for size in (1, 2, 4, 30, 200, 2000):
        for page in range(size):
            shared_lines = [
                f"on {percent}%"
                for percent in range(1, 20)
                if rng.random() < percent / 100
            ]
            pages.append(
                (f"site of {size}", "\n".join(["menu", *shared_lines, f"page {page}"]))
            )
    pages += [
        ("site of 200", "menu\nthe article\nand its end" + " " * padding)
        for padding in range(50)
    ]
    docs = create_small_dataframe(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id long, source string, text string",
    )
    cleaned = [row.text for row in sorted(remove_boilerplate(docs).collect())]
    assert cleaned == reference_line_dedup(pages)
    assert [doc_id for doc_id, text in enumerate(cleaned) if "menu" in text] == [0]
    assert {text.strip() for text in cleaned[-50:]} == {"the article\nand its end"}
