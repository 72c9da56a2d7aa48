"""Queries for tax filings."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import tax
from tillbook.sources.tables import read_documents, read_rates, read_reports


def vat_quarterly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net sales and VAT by quarter, country and rate, listing corrections to other periods separately."""
    return tax.quarterly_vat(read_reports(spark, data_dir), read_rates(spark, data_dir))


def us_state_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate US sales, untaxed sales and sales tax by state and month, with year-to-date totals."""
    return tax.sales_tax_by_state(read_reports(spark, data_dir))


def tax_credit_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly tax payable per country, carrying forward credit from months where refunds exceed sales."""
    return tax.tax_payable(read_reports(spark, data_dir))


def tax_lines_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charged tax by tax line rate, showing how much the report attributes to a different rate."""
    return tax.tax_by_line_rate(read_documents(spark, data_dir))
