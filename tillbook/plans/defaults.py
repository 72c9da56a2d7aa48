"""Default reporting periods and breakdown for queries."""

from datetime import date

from tillbook.functions.periods import month_range
from tillbook.policy import MAIN_MARKETS, Breakdown

REPORT_MONTH = "202509"
SUMMARY_MONTHS = tuple(month_range("202501", "202508"))
CLOSE_MONTHS = (*SUMMARY_MONTHS, REPORT_MONTH)
CLOSE_BREAKDOWN = Breakdown(
    ("rever", "ownbrand", "mirakl", "b2b"), main_markets=(*MAIN_MARKETS, "CH")
)
CLOSED_THROUGH = "202510"
RATE_RUN_DATE = date(2025, 12, 1)
RISK_MONTHS = ("202507", "202508")
FORECAST_MONTH = "202508"
