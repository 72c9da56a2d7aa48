"""Tests that compare approximate aggregates, samples and previews with exact results."""

from collections import Counter, defaultdict
from math import ceil, floor
from statistics import mean

import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows, collect_sql_rows
from tillbook.operators import statistics
from tillbook.plans import estimates, orders
from tillbook.sources.tables import read_documents, read_reports


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    exact_rows = collect_sql_rows(
        """-- uses: stored_orders
        SELECT shipping_country_code, period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_month, 'all']) AS period FROM stored_orders WHERE order_month IS NOT NULL)
        GROUP BY ALL""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_distinct_buyers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large_tables):
    documents_df = read_documents(spark, large_tables)
    duplicated_df = documents_df.union(documents_df).repartition(3)
    assert_tables_equal(
        *(
            statistics.estimate_distinct_buyers(df).drop("documents")
            for df in (documents_df, duplicated_df)
        )
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = collect_sql_rows(
        """-- uses: stored_orders
        SELECT order_month, payment_currency, list(gross ORDER BY gross)
        FROM stored_orders
        WHERE order_month IS NOT NULL AND payment_currency IS NOT NULL AND gross IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, data_dir)
    )
    for (*key, count, min_value, p50, p90, p99, max_value), (
        *expected_key,
        values,
    ) in zip(approx_rows, exact_rows, strict=True):
        assert (key, count, min_value, max_value) == (
            expected_key,
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_sample_draws_uniformly_from_every_stratum(spark, data_dir):
    population = defaultdict(dict)
    sampled_ranks = defaultdict(list)
    totals_sql = "SELECT order_month_yyyymm, payment_currency, order_id, sum(shown_gross_presentment) FROM closed_reports"
    for month, currency, order_id, gross in collect_sql_rows(
        f"{totals_sql} GROUP BY ALL", data_dir
    ):
        population[month, currency][order_id] = gross
    for month, currency, order_id, stratum_size, gross in collect_sorted_rows(
        estimates.audit_sample(spark, data_dir)
    ):
        assert (stratum_size, gross) == (
            len(population[month, currency]),
            population[month, currency][order_id],
        )
        sampled_ranks[month, currency].append(
            list(population[month, currency]).index(order_id) + 1
        )
    for stratum, ids in population.items():
        assert (
            len(sampled_ranks[stratum])
            == len(set(sampled_ranks[stratum]))
            == min(25, len(ids))
        )
        assert len(ids) < 200 or 0.15 < mean(sampled_ranks[stratum]) / len(ids) < 0.85


def test_sample_depends_on_seed_and_not_on_partitioning(spark, sample_tables):
    reports_df = read_reports(spark, sample_tables)
    sample = collect_sorted_rows(statistics.sample_orders(reports_df, 5, seed=1))
    assert sample == collect_sorted_rows(
        statistics.sample_orders(reports_df.repartition(7), 5, seed=1)
    )
    assert sample != collect_sorted_rows(
        statistics.sample_orders(reports_df, 5, seed=2)
    )


def test_previews_show_unchanged_rows(spark, data_dir):
    month_rows = Counter(
        collect_sql_rows("FROM flat_orders WHERE mes_yyyymm = '202509'", data_dir)
    )
    preview_rows = Counter(
        collect_sorted_rows(orders.orders_month_preview(spark, data_dir))
    )
    assert preview_rows <= month_rows
    assert preview_rows.total() == min(100, month_rows.total())

    source_rows = collect_sql_rows("FROM json_orders", data_dir)
    preview_rows = collect_sorted_rows(orders.raw_order_preview(spark, data_dir))
    assert set(preview_rows) <= set(source_rows)
    assert len(preview_rows) == min(1, len(source_rows))
