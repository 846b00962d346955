"""Feature and target columns for the models of the three subjects: hiring, investing and projects."""

from __future__ import annotations

from datetime import date

from panelwright.models.spec import ModelSpec

# Train/test cutoff: months on or after this date are excluded when fitting on historical data.
FIRST_TEST_MONTH = date(2020, 1, 1)

# Hiring models predict productivity growth from the base panel, its feature table, or four headline indicators.
HIRING_BASE = ModelSpec(
    ("population", "unemployment_rate", "productivity_index", "total_wage", "bsi"),
    "growth_rate_qoq",
)
HIRING = ModelSpec(
    (
        "unemployment_rate",
        "bsi_composite",
        "real_wage_growth",
        "population",
        "gfcf_ict_real",
        "unemployment_rate_ma3",
        "unemployment_rate_ma6",
        "unemployment_rate_change3",
        "unemployment_rate_std3",
        "bsi_composite_ma3",
        "bsi_composite_ma12",
        "bsi_composite_change3",
        "bsi_composite_std6",
        "real_wage_growth_change12",
        "growth_rate_qoq_lag1",
    ),
    "growth_rate_qoq",
)
HIRING_HEADLINE = ModelSpec(
    ("unemployment_rate", "bsi", "real_wage_growth", "population"), "growth_rate_qoq"
)

# The investing model predicts telecom output.
INVESTING = ModelSpec(
    (
        "ict_export",
        "ict_import",
        "exchange_rate",
        "gfcf_real",
        "software_investment",
        "corporate_loan_rate",
        "chip_equipment",
        "computer_equipment",
        "index_base",
    ),
    "gdp_telecom",
)

# The variant built from raw export files predicts total ICT sector output.
INVESTING_EXPORTS = ModelSpec(
    (
        "ict_export",
        "ict_import",
        "exchange_rate",
        "gfcf_real",
        "software_investment",
        "corporate_loan_rate",
        "chip_raw",
        "chip_adjusted",
        "electric_raw",
        "electric_adjusted",
        "computer_raw",
        "computer_adjusted",
    ),
    "sector_gdp",
)

# Project models predict business sentiment from the base panel or its feature table.
PROJECT_BASE = ModelSpec(
    ("gdp", "exchange_rate", "ccsi", "ict_production", "corporate_loan_rate"),
    "bsi_composite",
)
PROJECT = ModelSpec(
    (
        *PROJECT_BASE.features,
        "bsi_6m_ma",
        "gdp_12m_ma",
        "exchange_rate_12m_std",
        "ccsi_3m_momentum",
        "ict_prod_6m_momentum",
        "loan_rate_lag_3m",
    ),
    "bsi_composite",
)
