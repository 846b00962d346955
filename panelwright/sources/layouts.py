"""Layout definitions for the wide-format statistical exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Sentinel that selects a file's first column, regardless of its header.
FIRST_COLUMN = None


@dataclass(frozen=True)
class Layout:
    """The file layout of one dataset.

    ``labels`` maps each label column's output name to its source header; all other columns hold values. With two header
    lines, the first contains the periods and the second names the label columns and measures.
    """

    dataset: str
    labels: Mapping[str, str | None]
    header_lines: int = 1
    title_lines: int = 0

    def __post_init__(self) -> None:
        if self.header_lines not in (1, 2):
            raise ValueError("An export has one or two header lines.")

    @property
    def lines_above_data(self) -> int:
        return self.title_lines + self.header_lines


# Dataset layouts, with label headers exactly as the statistics portals export them.
SURVEY = Layout("survey", {"category": "기업경영판단별(1)"})
CAPITAL = Layout("capital", {"account": "계정항목별"})
POPULATION = Layout(
    "population", {"scenario": "가정별", "sex": "성별", "age": "연령별"}
)
PRODUCTIVITY = Layout(
    "productivity", {"industry1": "산업별(1)", "industry2": "산업별(2)"}, header_lines=2
)
UNEMPLOYMENT = Layout("unemployment", {"sex": "성별", "age": "연령계층별"})
WAGE_COMPONENTS = Layout(
    "wage_a", {"industry": "산업별", "size": "규모별"}, title_lines=1
)
WAGE_ITEMS = Layout(
    "wage_b",
    {"industry": "산업분류별", "size": "규모별", "item": "항목", "unit": "단위"},
)
PRICES = Layout("prices", {"district": "시도별"})
EXCHANGE = Layout("exchange", {"currency": "국가(통화단위)별"})
LOANS = Layout("loans", {"account": "계정항목별"})
TRADE = Layout(
    "trade",
    {f"industry{level}": f"ICT산업별({level})" for level in (1, 2, 3)},
    header_lines=2,
)
GDP = Layout("gdp", {"account": "계정항목별"})
EQUIPMENT = Layout(
    "equipment",
    {f"sector{level}": f"부문별(2020=100)({level})" for level in (1, 2, 3, 4, 5)},
    header_lines=2,
)
SOFTWARE = Layout(
    "software", {"expense1": "비목별(1)", "expense2": "비목별(2)"}, header_lines=2
)
POWER = Layout("power", {"month_label": "월별", "hour_label": "시간별"}, header_lines=2)

KNOWN_LAYOUTS = (
    SURVEY,
    CAPITAL,
    POPULATION,
    PRODUCTIVITY,
    UNEMPLOYMENT,
    WAGE_COMPONENTS,
    WAGE_ITEMS,
    PRICES,
    EXCHANGE,
    LOANS,
    TRADE,
    GDP,
    EQUIPMENT,
    SOFTWARE,
    POWER,
)

# A single export of annual amounts by sector for all areas: a title line, a year header, then a measure header.
ANNUAL_SHEET = Layout(
    "annual_sheet",
    {
        name: name
        for name in (
            "sheet_row_id",
            "area_id",
            "level1",
            "level2",
            "level3",
            "unit_name",
        )
    },
    header_lines=2,
    title_lines=1,
)
