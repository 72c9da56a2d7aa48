"""Tests that every query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from tests.compare import assert_matches_sql
from tillbook.operators.sizes import BROADCAST_LIMIT_SETTING
from tillbook.plans.catalog import QUERIES
from tillbook.plans.expected import load_expected_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]

# One query for each join that broadcasts its smaller side only when it is within the size limit.
QUERIES_WITH_SIZE_BASED_JOINS = [
    "monthly_report",
    "report_incremental_refresh",
    "report_restatement",
    "report_sorted_export",
    "exchange_chain_roots",
    "repeated_documents",
    "document_upsert",
    "order_version_history",
    "vat_rate_audit",
    "stream_vat_alerts",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_tables, name):
    assert_query_matches_sql(spark, name, sample_tables)


@pytest.mark.usefixtures("in_several_partitions")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_tables, name):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.usefixtures("in_several_partitions")
@pytest.mark.parametrize("name", QUERIES_WITH_SIZE_BASED_JOINS)
def test_matches_sql_with_broadcast_joins_disabled(
    spark, setting, awkward_tables, name
):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_query_matches_sql(spark, name, empty_tables)
