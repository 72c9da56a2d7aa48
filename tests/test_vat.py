"""Tests for the VAT rate table and the postcode range lookup."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.compare import collect_sorted_rows, collect_sql_rows
from tests.shop import make_documents_df, make_order, rate, table
from tillbook.jobs.vat_table import VatTable
from tillbook.operators import vat_checks, vat_ranges
from tillbook.operators.vat_rates import RATE_COLUMNS, RATE_KEY
from tillbook.plans import vat


@pytest.fixture(scope="module")
def built_in(spark, tmp_path_factory):
    vat_table = VatTable(spark, str(tmp_path_factory.mktemp("vat")))
    vat_table.load_built_in()
    return vat_table


def test_built_in_table_covers_27_countries_without_overlaps_or_gaps(built_in):
    rates = built_in.read()
    summary = rates.agg(
        count("*"), count_distinct("shipping_country_code"), F.sum("standard_rate")
    ).first()
    assert tuple(summary) == (34, 27, Decimal("6.60"))
    assert rates.filter(
        "datediff(current_date(), updated_date) not between 0 and 1"
    ).isEmpty()
    assert vat_ranges.find_overlaps_and_gaps(rates).isEmpty()


def test_built_in_rates_at_spanish_zone_boundaries(spark, built_in):
    spanish_rates = {
        "34999": 21,
        "35000": 7,
        "35999": 7,
        "36000": 21,
        "38500": 7,
        "51001": 0,
        "52999": 0,
        None: 21,
    }
    orders = [
        *(make_order(postcode=postcode) for postcode in spanish_rates),
        make_order(country="PT", postcode="1000-001"),
    ]
    result = vat_checks.lookup_document_rates(
        make_documents_df(spark, *orders), built_in.read()
    )
    assert [
        value * 100
        for _, value in collect_sorted_rows(result, "order_id", "standard_rate")
    ] == [*spanish_rates.values(), 23]


@pytest.mark.parametrize(
    ("row", "status"),
    [
        (rate("GB", None, 5, "0.2"), "null_value"),
        (rate("GBR", 1, 5, "0.2"), "bad_country"),
        (rate("GB", 1, 5, "9.9999"), "duplicate_key"),
        (rate("GB", 10, 5, "0.2"), "reversed_range"),
        (rate("ES", 35000, 35999, "0.2"), "duplicate_key"),
    ],
)
def test_insert_with_invalid_row_writes_nothing(spark, built_in, row, status):
    with pytest.raises(ValueError, match=status):
        built_in.insert(table(spark, "vat_rates", [rate("GB", 1, 5, "0.2"), row]))
    assert built_in.read().count() == 34


def test_initial_load_overwrites_table_and_counts_documents_per_range(
    spark, location, awkward_tables
):
    vat.vat_rates_load(spark, awkward_tables, location=location)
    range_counts = collect_sorted_rows(
        vat.vat_rates_initial_load(spark, awkward_tables, location=location),
        *RATE_KEY,
        "documents"
    )
    destinations = collect_sql_rows(
        "-- uses: stored_orders\n"
        "SELECT shipping_country_code, postcode_number FROM stored_orders WHERE postcode_number IS NOT NULL",
        awkward_tables,
    )
    assert len(range_counts) == 34
    for country, start, end, document_count in range_counts:
        assert document_count == sum(
            code == country and start <= postcode <= end
            for code, postcode in destinations
        )


def test_load_writes_accepted_and_rejected_rows_to_separate_tables(
    spark, location, awkward_tables
):
    statuses = vat.vat_rates_load(spark, awkward_tables, location=location)
    vat_table = VatTable(spark, location)
    assert collect_sorted_rows(vat_table.read()) == collect_sorted_rows(
        statuses.filter("status = 'loaded'"), *RATE_COLUMNS
    )
    rejected_rows = collect_sorted_rows(
        statuses.filter("status != 'loaded'"), "change_id", "status"
    )
    assert (
        collect_sorted_rows(vat_table.refused.read(), "change_id", "status")
        == rejected_rows
    )


def test_upsert_is_idempotent(spark, location, awkward_tables):
    first_run_rows = collect_sorted_rows(
        vat.vat_rates_upsert(spark, awkward_tables, location=location), *RATE_COLUMNS
    )
    vat.vat_rates_upsert(spark, awkward_tables, location=location)
    vat_table = VatTable(spark, location)
    assert collect_sorted_rows(vat_table.read()) == first_run_rows
    reasons = {
        status for (status,) in collect_sorted_rows(vat_table.refused.read(), "status")
    }
    assert reasons == {"null_value", "bad_country", "bad_rate", "reversed_range"}


def test_range_lookup_matches_brute_force_search(spark):
    rng = Random(11)

    def random_postcode():
        return rng.randrange(10 ** rng.choice([1, 2, 3, 5, 9, 18]))

    ranges = {
        tuple(sorted([random_postcode() - 3, random_postcode()])) for _ in range(60)
    } | {(-(2**63), -7), (10**17, 2**63 - 1)}
    boundary_values = {
        bound + offset for bounds in ranges for bound in bounds for offset in (-1, 0, 1)
    }
    postcodes = sorted(
        code
        for code in boundary_values | {random_postcode() for _ in range(200)}
        if 0 <= code < 10**18
    )

    def find_narrowest_range(postcode):
        matches = [
            (end - start, start, end)
            for start, end in ranges
            if start <= postcode <= end
        ]
        return min(matches, default=(None,) * 3)[1:]

    rates = table(spark, "vat_rates", (rate("ES", *bounds, "0.1") for bounds in ranges))
    result = vat_checks.lookup_document_rates(
        make_documents_df(
            spark, *(make_order(postcode=str(code)) for code in postcodes)
        ),
        rates,
    )
    assert collect_sorted_rows(result, "postcode_number", "zip_ini", "zip_fin") == [
        (code, *find_narrowest_range(code)) for code in postcodes
    ]
