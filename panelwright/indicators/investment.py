"""Investment indicators: capital, exchange and loan rates, trade, output, equipment, software and power use.

The default labels come from the Korean statistics portals; each class docstring gives their meaning in English.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from panelwright.functions.numbers import to_number
from panelwright.functions.periods import (
    is_provisional,
    parse_month,
    parse_quarter,
    parse_year,
)
from panelwright.functions.text import (
    clean_text,
    map_code,
    first_matching_label,
    trim_whitespace,
)
from panelwright.indicators.extractor import LINEAGE_COLUMNS, Extractor
from panelwright.operators.reshape import pivot_mean
from panelwright.sources import layouts
from panelwright.sources.exports import unpivot_value_cells


def _header_year() -> Column:
    return year(parse_year("header"))


@dataclass(frozen=True)
class CapitalFormation(Extractor):
    """Extracts the ICT industry's annual gross fixed capital formation. Non-numeric values are kept as null."""

    layout = layouts.CAPITAL
    account: str = "정보통신업"

    def wanted(self) -> Column:
        return clean_text("account") == self.account

    def row_labels(self) -> Sequence[str]:
        return [self.account]

    def series(self, sheets: DataFrame) -> DataFrame:
        cells = unpivot_value_cells(self.wanted_rows(sheets), stat_year=_header_year())
        return cells.select(
            *LINEAGE_COLUMNS, "stat_year", to_number("cell").alias("gfcf_real")
        )


@dataclass(frozen=True)
class ExchangeRate(Extractor):
    """Extracts the annual exchange rate of the Korean won."""

    layout = layouts.EXCHANGE
    currency: str = "대한민국(Won)"

    def wanted(self) -> Column:
        return trim_whitespace("currency") == self.currency

    def row_labels(self) -> Sequence[str]:
        return [self.currency]

    def series(self, sheets: DataFrame) -> DataFrame:
        cells = unpivot_value_cells(
            self.wanted_rows(sheets),
            stat_year=_header_year(),
            exchange_rate=to_number("cell"),
        )
        return cells.select(*LINEAGE_COLUMNS, "stat_year", "exchange_rate")


@dataclass(frozen=True)
class LoanRate(Extractor):
    """Extracts the monthly corporate loan rate, in percent per year. ``origin`` lists the lineage columns to keep."""

    layout = layouts.LOANS
    account: str = "기업대출 (연리%)"
    origin: tuple[str, ...] = LINEAGE_COLUMNS

    def wanted(self) -> Column:
        return trim_whitespace("account") == self.account

    def row_labels(self) -> Sequence[str]:
        return [self.account]

    def series(self, sheets: DataFrame) -> DataFrame:
        cells = unpivot_value_cells(
            self.wanted_rows(sheets),
            month_start=parse_month("header"),
            loan_rate=to_number("cell"),
        )
        return cells.select(*self.origin, "month_start", "loan_rate")


@dataclass(frozen=True)
class TradeAmounts(Extractor):
    """Extracts annual ICT trade totals in long format, by ``kind``. :meth:`totals` pivots them to wide format."""

    layout = layouts.TRADE
    industry: str = "합계"
    import_header: str = "수입액 (백만US$)"
    export_header: str = "수출액 (백만US$)"

    def wanted(self) -> Column:
        return trim_whitespace("industry1") == self.industry

    def row_labels(self) -> Sequence[str]:
        return [self.industry]

    def series(self, sheets: DataFrame) -> DataFrame:
        kind = map_code(
            "measure",
            {self.import_header: "ict_import", self.export_header: "ict_export"},
        )
        cells = unpivot_value_cells(
            self.wanted_rows(sheets),
            stat_year=_header_year(),
            kind=kind,
            amount=to_number("cell"),
        )
        return cells.select(*LINEAGE_COLUMNS, "stat_year", "kind", "amount")

    @staticmethod
    def totals(amounts: DataFrame) -> DataFrame:
        """Pivot to one row per file and year, with the mean ``ict_import`` and ``ict_export``."""
        return pivot_mean(
            amounts,
            [*LINEAGE_COLUMNS, "stat_year"],
            "kind",
            "amount",
            ["ict_import", "ict_export"],
        )


@dataclass(frozen=True)
class SectorOutput(Extractor):
    """Extracts the quarterly output of the given sectors, by default the ICT industry."""

    layout = layouts.GDP
    accounts: tuple[str, ...] = ("정보통신업",)

    def wanted(self) -> Column:
        return col("account").isin(*self.accounts)

    def row_labels(self) -> Sequence[str]:
        return self.accounts

    def series(self, sheets: DataFrame) -> DataFrame:
        return self.dated(self.long_form(self.wanted_rows(sheets)))

    @staticmethod
    def long_form(rows: DataFrame) -> DataFrame:
        """Unpivot the rows to long format, leaving the values as strings."""
        return unpivot_value_cells(rows).select(
            *LINEAGE_COLUMNS,
            col("account").alias("category"),
            col("header").alias("period_label"),
            "cell",
        )

    @staticmethod
    def dated(long_df: DataFrame) -> DataFrame:
        """Parse the quarter start dates and numeric values, dropping rows whose period is not a quarter."""
        parsed_cols = {
            "quarter_start": parse_quarter("period_label"),
            "sector_gdp": to_number("cell"),
        }
        return (
            long_df.withColumns(parsed_cols).dropna(subset="quarter_start").drop("cell")
        )


@dataclass(frozen=True)
class EquipmentIndices(Extractor):
    """Extracts monthly investment indices for electrical equipment, computers (level 4) and chip machinery (level 5).

    ``origin`` lists the lineage columns to keep.
    """

    layout = layouts.EQUIPMENT
    level4_domains: tuple[str, ...] = ("전기기기 및 장치", "컴퓨터사무용기계")
    level5_domains: tuple[str, ...] = ("반도체 제조용 기계",)
    origin: tuple[str, ...] = LINEAGE_COLUMNS

    def wanted(self) -> Column:
        return self._domain().isNotNull()

    def row_labels(self) -> Sequence[str]:
        return self.level4_domains + self.level5_domains

    def series(self, sheets: DataFrame) -> DataFrame:
        rows = self.wanted_rows(sheets).withColumn("domain_name", self._domain())
        return unpivot_value_cells(
            rows, month_start=parse_month("header"), index_value=to_number("cell")
        ).select(
            *self.origin,
            "domain_name",
            "month_start",
            col("measure").alias("index_type"),
            "index_value",
            is_provisional("header").alias("provisional"),
        )

    def _domain(self) -> Column:
        return first_matching_label(
            {"sector4": self.level4_domains, "sector5": self.level5_domains}
        )


@dataclass(frozen=True)
class SoftwareSpending(Extractor):
    """Extracts annual R&D spending on computer software, in millions of won."""

    layout = layouts.SOFTWARE
    expense: str = "컴퓨터 소프트웨어"
    measure: str = "연구개발비 (백만원)"

    def wanted(self) -> Column:
        return col("expense2") == self.expense

    def row_labels(self) -> Sequence[str]:
        return [self.expense]

    def series(self, sheets: DataFrame) -> DataFrame:
        return self.numbers_only(self.long_form(sheets))

    def long_form(self, sheets: DataFrame) -> DataFrame:
        """Return the raw amounts in long format, including the ``-`` placeholder for years before reporting began."""
        return (
            unpivot_value_cells(self.wanted_rows(sheets), stat_year=_header_year())
            .where(col("measure").contains(self.measure))
            .select(
                *LINEAGE_COLUMNS,
                col("expense1").alias("expense_group"),
                "stat_year",
                col("cell").alias("amount"),
            )
        )

    @staticmethod
    def numbers_only(long_df: DataFrame) -> DataFrame:
        """Parse the amounts and drop non-numeric rows. Restore empty group labels, which CSV reads back as null."""
        return (
            long_df.fillna("", "expense_group")
            .withColumn("amount", to_number("amount"))
            .dropna(subset="amount")
        )


@dataclass(frozen=True)
class PowerProfile(Extractor):
    """Extracts the power consumption coefficient of the computer programming industry, by year, month and hour."""

    layout = layouts.POWER
    industry: str = "컴퓨터 프로그래밍"

    def series(self, sheets: DataFrame) -> DataFrame:
        industry_cols = F.filter(
            "columns", lambda column: column["measure"].contains(self.industry)
        )
        cells = unpivot_value_cells(
            self.wanted_rows(sheets.withColumn("columns", industry_cols)),
            stat_year=_header_year(),
        )
        return cells.select(
            *LINEAGE_COLUMNS,
            "month_label",
            "hour_label",
            "stat_year",
            to_number("cell").alias("coefficient"),
        )
