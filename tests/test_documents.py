"""Tests for order document parsing. The malformed JSON strings are synthetic and deliberately corrupted."""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tests.shop import (
    to_json_text,
    make_documents_df,
    make_order,
    payment,
    refund,
    shipping_line,
)
from tillbook.functions import preselection
from tillbook.functions.labels import FLAGS, channel_flags
from tillbook.operators.profile import profile_json_paths
from tillbook.sources.documents import TYPED_FIELDS, apply_preselection, parse_orders
from tillbook.sources.tables import read_table


def assert_field_values(spark, field, cases):
    """Assert the parsed value of `field` for each (document, expected value) pair."""
    parsed_df = parse_orders(
        make_documents_df(spark, *(document for document, _ in cases)), field
    )
    actual = [
        tuple(row)
        for row in parsed_df.orderBy("order_id").select("raw_json", field).collect()
    ]
    assert actual == [(to_json_text(document), value) for document, value in cases]


def get_prefiltered_ids(spark, prefilter, *orders):
    return sorted(
        row.order_id
        for row in apply_preselection(
            make_documents_df(spark, *orders), prefilter
        ).collect()
    )


def test_only_a_single_valid_json_object_is_usable(spark):
    usable = [
        "{}",
        ' {"name": "a"}\r\n',
        '{"refunds": {}}',
        '{"malformed": 1, "end mark": 2}',
        '{"a": 1e999}',
    ]
    unusable = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "7",
        '"a"',
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    unusable += [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        "{a: 1}",
        "{} // a",
    ]
    unusable += ['{},{"end mark": "0"}]}', '{"refunds": {}} x']
    assert_field_values(
        spark,
        "usable",
        [(text, True) for text in usable] + [(text, False) for text in unusable],
    )


def test_usable_flag_matches_strict_python_parser_on_fuzzed_json(spark):
    rng = Random(8)
    valid_json = to_json_text(
        make_order(
            unknown=[1.5, {"a": None}],
            refunds=[refund(1, "2025-09-11T10:00:00", payment(1, 2.5))],
        )
    )
    insertions = [
        *'{}[]",:\\ \n01-.e+x/\x00\x0c\ufeff',
        "",
        "",
        "",
        "null",
        "NaN",
        "\\u12",
        "{}",
    ]

    def mutate_json():
        position = rng.randint(0, len(valid_json))
        return (
            valid_json[:position]
            + rng.choice(insertions)
            + valid_json[position + rng.choice([0, 1, 5]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.JSONDecoder(parse_constant=int).decode(text), dict)
        except ValueError:
            return False

    parsed_rows = (
        parse_orders(
            make_documents_df(spark, *(mutate_json() for _ in range(3000))),
            *TYPED_FIELDS,
        )
        .toArrow()
        .to_pylist()
    )
    assert [
        row["raw_json"]
        for row in parsed_rows
        if row["usable"] != is_json_object(row["raw_json"])
    ] == []


def test_parses_documents_with_deep_nesting_or_long_numbers(spark):
    extreme_values = ["[" * 20_000 + "]" * 20_000, "9" * 1100]
    texts = [
        f'{{"x": {value}, {to_json_text(make_order(refunds=refunds))[1:]}'
        for value in extreme_values
        for refunds in ([], {})
    ]
    assert_field_values(
        spark,
        "gross",
        [*((text, 100) for text in texts), (texts[1].replace("]]", "]", 1), None)],
    )
    assert_field_values(
        spark, "not_a_list", list(zip(texts, [False, True] * 2, strict=True))
    )


def test_profiles_deeply_nested_document_to_full_depth(spark):
    depth = 11_000
    profile_df = profile_json_paths(
        make_documents_df(
            spark, '{"name": "a", "x": ' + '{"": ' * depth + "1" + "}" * (depth + 1)
        )
    )
    path_stats_df = profile_df.groupBy("kind").agg(
        count("*"), F.max(length("json_path"))
    )
    assert sorted(map(tuple, path_stats_df.collect())) == [
        ("number", 1, depth + 1),
        ("object", depth, depth),
        ("string", 1, 4),
    ]


def test_malformed_json_is_not_partially_parsed(spark):
    cases = [
        ('{"name": "a"}', "a"),
        ('{"name": "a", "b": ', None),
        ('{"name": "a"} x', None),
        ('{"Name": "a"}', None),
    ]
    assert_field_values(
        spark,
        "order_name",
        [*cases, ('{"n\\u0061me": 12}', "12"), ('{"name": ""}', "")],
    )


def test_decimal_parsing_is_exact_and_strict(spark):
    valid_amounts = {
        '"12.50"': "12.5",
        "12.5": "12.5",
        '"-007"': "-7",
        "123456789012.123456": "123456789012.123456",
        '"999999999999.999999"': "999999999999.999999",
        '"0.0000005"': "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999": "0",
        "1.5e7": "15000000",
        "25E-6": "0.000025",
    }
    invalid_amounts = [
        '""',
        '"12,50"',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '".5"',
        '"5."',
        '"1.5E7"',
        '"١"',
        "true",
        "[1]",
        "{}",
    ]
    invalid_amounts += ["1000000000000", '"-1000000000000.0"', "1e12", "1e999"]

    def make_subtotal_json(amount):
        return (
            '{"subtotal_price_set": {"presentment_money": {"amount": ' + amount + "}}}"
        )

    valid_cases = [
        (make_subtotal_json(text), Decimal(value))
        for text, value in valid_amounts.items()
    ] + [(make_subtotal_json("null"), None)]
    assert_field_values(
        spark,
        "subtotal",
        valid_cases + [(make_subtotal_json(text), None) for text in invalid_amounts],
    )
    flag_cases = [(text, False) for text, _ in valid_cases] + [
        (make_subtotal_json(text), True) for text in invalid_amounts
    ]
    assert_field_values(spark, "unreadable_number", flag_cases)


def test_timestamps_preserve_local_time_without_zone_conversion(spark):
    valid_timestamps = {
        "2025-09-30T23:30:00-04:00": datetime(2025, 9, 30, 23, 30),
        "2025-09-01T00:00:00+18:00": datetime(2025, 9, 1),
        "2024-02-29T10:00:00.123456Z": datetime(2024, 2, 29, 10, 0, 0, 123456),
        # This time falls in the daylight saving gap of the session time zone.
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_timestamps = [
        "2025-02-29T10:00:00",
        "2025-09-31T10:00:00",
        "2025-09-10T24:00:00",
        "2025-09-10T10:00:60",
    ]
    invalid_timestamps += [
        "2025-09-10",
        "2025-09-10T10:00:00.1234567",
        "2025-09-10T10:00:00+18:01",
        "2025-09-10T10:00:00\n",
    ]
    cases = {**valid_timestamps, **dict.fromkeys(invalid_timestamps)}
    assert_field_values(
        spark,
        "order_at",
        [(make_order(at=text), expected) for text, expected in cases.items()],
    )


def test_postcode_number_extracts_digits(spark):
    cases = {
        "28001": 28001,
        "1000-001": 1000001,
        "SW1A 1AA": 11,
        "00012": 12,
        "9" * 18: 10**18 - 1,
    }
    cases |= {None: -1, "": -1, "٣": -1, "0" * 19: None}
    assert_field_values(
        spark,
        "postcode_number",
        [(make_order(postcode=text), expected) for text, expected in cases.items()],
    )


def test_shipping_prefers_the_discounted_price_even_if_zero(spark):
    cases = [
        ([shipping_line("6.00", "4.90")], "4.90"),
        ([shipping_line("5.00", "0.00", ["1.00"])], "0"),
        ([shipping_line("9.90", "n/a", ["1.00", None, "0.50"])], "8.40"),
        ([shipping_line(allocations=["1.00"]), shipping_line("7.25"), {}], "7.25"),
        (shipping_line("7.25"), "0"),
        (None, "0"),
    ]
    assert_field_values(
        spark,
        "shipping",
        [(make_order(shipping_lines=lines), Decimal(value)) for lines, value in cases],
    )


def test_gross_adds_tax_only_for_exact_us_country_code(spark):
    cases = [
        (make_order(country="US"), 121),
        (make_order(country="US", tax=None), 100),
        (make_order(country="us"), 100),
    ]
    assert_field_values(
        spark,
        "gross",
        [*cases, (make_order(country=None), 100), (make_order(subtotal=None), None)],
    )


def test_empty_note_does_not_fall_back_to_nested_note(spark):
    notes = {"a\r\n\r\nb\n": "a\\nb\\n", "": "", None: "inner"}
    assert_field_values(
        spark,
        "order_note",
        [
            (make_order(note=note, order={"note": "inner"}), expected)
            for note, expected in notes.items()
        ],
    )


def test_gateways_serialize_to_compact_json_without_unicode_escapes(spark):
    cases = [
        (["móvil 🎁", 'a"b'], '["móvil 🎁","a\\"b"]'),
        ([], "[]"),
        ("card", '"card"'),
        (None, None),
    ]
    assert_field_values(
        spark,
        "payment_gateway_names",
        [(make_order(payment_gateway_names=names), text) for names, text in cases],
    )


def test_channel_flags_match_tag_substrings_case_insensitively(spark):
    tags_df = parse_orders(
        make_documents_df(
            spark, make_order(tags="forever, MIRAKL-es"), make_order(tags=None)
        ),
        "tags",
    )
    flag_rows = (
        tags_df.orderBy("order_id").select(*channel_flags(col("tags"))).collect()
    )
    assert [[flag for flag in FLAGS if row[flag] != 0] for row in flag_rows] == [
        ["is_rever_tag", "is_mirakl_tag"],
        [],
    ]


def test_distinguishes_non_array_values_from_missing_fields(spark):
    top_level_cases = [
        (make_order(), False),
        (make_order(refunds=[]), False),
        (make_order(refunds=None), True),
        (make_order(refunds={}), True),
    ]
    assert_field_values(spark, "not_a_list", top_level_cases)
    nested_cases = [
        ({}, False),
        ({"transactions": []}, False),
        ({"transactions": None}, True),
        ({"transactions": 1}, True),
    ]
    assert_field_values(
        spark,
        "inner_not_a_list",
        [(make_order(refunds=[entry]), expected) for entry, expected in nested_cases],
    )


def test_field_values_do_not_depend_on_other_selected_fields(spark, awkward_tables):
    documents_df = read_table(spark, awkward_tables, "json_orders")
    fully_parsed = parse_orders(documents_df, *TYPED_FIELDS).toArrow()
    for field in TYPED_FIELDS:
        assert (
            parse_orders(documents_df, field).select(field).toArrow()[field].to_pylist()
            == fully_parsed[field].to_pylist()
        )


def test_parses_large_document_without_truncation(spark):
    refunds = [
        refund(i, "2025-09-11T10:00:00", payment(i, "0.01")) for i in range(3000)
    ]
    parsed_df = parse_orders(
        make_documents_df(spark, make_order(tags="x" * 21_000_000, refunds=refunds)),
        "tags",
        "refund_count",
    )
    assert parsed_df.select(length("tags"), "refund_count").collect() == [
        (21_000_000, 3000)
    ]


def test_month_prefilter_drops_only_definite_non_matches(spark):
    august_order = make_order(at="2025-08-31T23:30:00-04:00")
    non_matches = [
        august_order,
        august_order
        | {"note": "due 2025-09-01", "refunds": [refund(1, "2025-10-01T00:00:00Z")]},
    ]
    candidates = [
        make_order(),
        august_order | {"refunds": [refund(1, "2025-09-01T00:00:00Z")]},
        august_order | {"refunds": [refund(1, None)]},
        make_order(at="2025-02-30T10:00:00"),
        '{"created_at" :\n "2025\\u002d09-10T10:00:00"}',
        '{"created\\u005fat": "2025-09-10T10:00:00", "a": {"created_at": "2025-08-10T10:00:00"}}',
        "{}",
        None,
    ]
    assert get_prefiltered_ids(
        spark, preselection.may_match_months(["202509"]), *candidates, *non_matches
    ) == list(range(1, 9))


def test_refund_prefilter_handles_whitespace_and_escapes(spark):
    texts = [
        '{"refunds" : [\n{}]}',
        '{"\\u0072efunds": [{}]}',
        '{"a": {"refunds": []}, "refunds": [{}]}',
    ]
    assert get_prefiltered_ids(
        spark, preselection.may_have_refunds(), *texts, '{"refunds": [ ]}', "{}", None
    ) == [1, 2, 3]


@pytest.mark.parametrize("month", ["2025-09", "202513", "20259", ".*"])
def test_rejects_invalid_month_format(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        preselection.may_match_months([month])


def test_not_a_list_filter_parses_variants_only_once(spark):
    documents_df = spark.range(1).selectExpr("string(id) as raw_json")
    invalid_df = (
        parse_orders(documents_df, "not_a_list").filter("not_a_list").select("raw_json")
    )
    plan = invalid_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(tax_lines,VariantType") == 1
